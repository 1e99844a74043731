"""Mixing a corpus to target weights when documents belong to domains only partly.

A naive Bayes classifier, fitted on labelled documents, gives each document a probability for
every domain. A document's tokens count towards the domains in these shares. Nonnegative rates
(how often a document is repeated on average) are then fitted by projected gradient so that the expected
token totals of the domains meet the targets, staying as close to 1 as they can.

Probabilities are kept in steps of 0.01. Documents with equal probabilities get equal rates, so
each gradient step runs over one small aggregate instead of the corpus.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.expressions import let
from lodestar.session import cut_lineage

BUCKETS = 1 << 14
LABELLED_ROWS = 20_000
STEPS = 100
ONCE = 0.005  # rates this close to 1 are 1, so that the fit's tolerance leaves out no document


def hashed_words(text: str = "text", buckets: int = BUCKETS) -> Column:
    """Bucket of every word as written; an empty array for null or blank texts."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    return F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))


def fit_domains(
    docs: DataFrame, labelled: DataFrame, text: str = "text", buckets: int = BUCKETS, most: int = LABELLED_ROWS,
) -> dict[str, tuple[float, list[float]]]:
    """Log prior and evidence of each word bucket for every ``domain`` of ``labelled`` (``doc_id``,
    ``domain``): the log of how much more often its words occur there than in all labelled documents.

    About ``most`` labelled rows are used, chosen by a hash of the id; the model doesn't get
    better with more, and the labels used can be sent to every executor. Rows with a null are left out.
    """
    known = labelled.where("doc_id is not null and domain is not null").dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    used = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    words = docs.select("doc_id", text).join(F.broadcast(used), "doc_id").select("domain", hashed_words(text, buckets).alias("words"))
    counts = (
        words.select("domain", F.explode("words").alias("bucket")).groupBy("domain", "bucket").count()
        .groupBy("domain").agg(F.sum("count").alias("words"), F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("each"))
    )
    documents = {r.domain: r["count"] for r in words.groupBy("domain").count().collect()}
    rows = counts.orderBy("domain").collect()
    every = sum(r["words"] for r in rows)
    common = [sum(r.each.get(b, 0) for r in rows) / every for b in range(buckets)] if every else []
    return {r.domain: (
        log(documents[r.domain] / sum(documents.values())),
        [log((r.each.get(b, 0) + 1) / (r["words"] * share + 1)) for b, share in enumerate(common)],
    ) for r in rows}


def memberships(words: Column, model: dict[str, tuple[float, list[float]]], sharpness: float = 1.0) -> Column:
    """Array of a document's probability for each domain of ``model``, in steps of 0.01, summing to 1.

    ``words`` are its ``hashed_words``. ``sharpness`` scales their evidence, as words of a text are
    not independent. A text without words gets the prior, and without a model there is one domain.
    """
    if len(model) < 2:
        return F.array(F.lit(1.0))
    (first_prior, first), *others = model.values()

    def odds(prior: float, weights: list[float]) -> Column:
        ratio = F.split(F.lit(",".join(f"{w - v:.6g}" for w, v in zip(weights, first))), ",").cast("array<double>")
        evidence = F.aggregate(words, F.lit(0.0), lambda total, b: total + F.get(ratio, b))
        return F.exp(F.least(F.lit(500.0), F.lit(prior - first_prior) + F.lit(sharpness) * evidence))

    def shares(x: Column) -> Column:
        whole = F.aggregate(x, F.lit(1.0), lambda a, b: a + b)
        return let(F.transform(x, lambda o: F.floor(100 * o / whole + 0.5).cast("int")), lambda percent: F.transform(
            F.concat(F.array(F.greatest(F.lit(0), 100 - F.aggregate(percent, F.lit(0), lambda a, b: a + b))), percent),
            lambda p: p / 100))

    return let(F.array(*[odds(*other) for other in others]), shares)


def _rate(shares: Column, history: list[list[float]]) -> Column:
    """Rate after the steps in ``history``: one number per domain, and how far to carry on beyond."""
    if not history:
        return F.lit(1.0)

    def move(at: Column, step: Column) -> Column:
        pull = F.aggregate(F.zip_with(shares, step, lambda p, g: F.coalesce(p, F.lit(0.0)) * g), F.lit(0.0), lambda a, x: a + x)
        rate = F.greatest(F.lit(0.0), at["ahead"] - pull)
        ahead = F.greatest(F.lit(0.0), rate + F.element_at(step, -1) * (rate - at["rate"]))
        return F.struct(rate.alias("rate"), ahead.alias("ahead"))

    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"))
    return F.aggregate(F.lit(history), start, move, lambda at: at["ahead"])


def fit_rates(groups: DataFrame, targets: list[float], steps: int = STEPS, tolerance: float = 2e-3) -> list[list[float]]:
    """Projected gradient steps with momentum that bring the domains' expected totals to ``targets``.

    ``groups`` has ``shares`` and their ``tokens``. Residuals are weighed by the domains' size, for which
    a step length of 1 is safe. Stops when every total is within ``tolerance`` of its target, or
    after ``steps`` (targets can be out of reach, as for a domain without documents).
    """
    def totals(history: list[list[float]]) -> list[float]:
        tokens = F.col("tokens") * _rate(F.col("shares"), history)
        return [x or 0.0 for x in groups.agg(*[F.sum(tokens * F.get("shares", F.lit(k))) for k in range(len(targets))]).first()]

    start = now = totals([])
    history: list[list[float]] = []
    pace = 1.0
    while len(history) < steps and any(abs(x - t) > tolerance * max(t, 1.0) for x, t in zip(now, targets)):
        following = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        history.append([(x - t) / s if s else 0.0 for x, t, s in zip(now, targets, start)] + [(pace - 1) / following])
        pace, now = following, totals(history)
    return history


def mix(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float], anchor: str, text: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` (the columns in ``keep``, or all) as struct ``row`` with ``tokens``, ``shares`` by domain, ``rate`` and ``copies``.

    ``weights`` gives every domain its share of the mixed corpus' tokens. The mixture is as large as
    it has to be for all tokens of the ``anchor`` domain to be used once. ``copies`` is the rate
    rounded up or down, by a hash of the document, so that it is met on average. Texts without words have no
    tokens and get the rate of the prior. Without labelled documents every rate is 1.
    """
    model = fit_domains(docs, labelled, text)
    names = list(model)
    judged = let(hashed_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("tokens"), memberships(words, model).alias("shares")))
    rows = cut_lineage(docs.select(
        F.struct(*(keep or ["*"])).alias("row"), judged.alias("judged"), F.xxhash64("doc_id", text).alias("draw"),
    ).select("row", "judged.*", "draw"))
    history: list[list[float]] = []
    if anchor in names:
        groups = cut_lineage(rows.groupBy("shares").agg(F.sum("tokens").alias("tokens")))
        used = groups.agg(F.sum(F.col("tokens") * F.get("shares", F.lit(names.index(anchor))))).first()[0] or 0.0
        history = fit_rates(groups, [used * weights.get(name, 0.0) / weights[anchor] for name in names])
    fitted = _rate(F.col("shares"), history)
    rate = F.when(F.abs(fitted - 1) < ONCE, 1.0).otherwise(fitted)
    part = F.pmod("draw", F.lit(1 << 20)) / (1 << 20)
    by_domain = F.map_from_arrays(F.lit(names), "shares") if names else F.lit(None).cast("map<string,double>")
    return (
        rows.withColumn("rate", rate)
        .select("row", "tokens", by_domain.alias("shares"), "rate", F.floor(F.col("rate") + part).cast("int").alias("copies"))
    )


def mixed_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], anchor: str, text: str = "text") -> DataFrame:
    """``docs`` with every document repeated as often as the mixture asks, or left out.

    A document that most likely belongs to the ``anchor`` domain always stays, even if its small share of another domain lowers its rate.
    """
    mixture = mix(docs, labelled, weights, anchor, text)
    own = F.coalesce(F.col("shares")[anchor] > 0.5, F.lit(False)).cast("int")
    return mixture.select("row", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", own)))).select("row.*")
