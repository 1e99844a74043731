"""Which names are mentioned together, how they are connected, and what topics they form.

Names are marked in the text, found by a supplied function, or found as entities: words, and phrases of words that
stand side by side much more often than chance would have it. Two names are linked when a text mentions both.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import text as tx
from lodestar.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIFT = 10.0  # times as often side by side as by chance
TOGETHER = 5  # times side by side at least
PART = 500_000  # names at most whose numbers are gathered in one row


def bracketed_names(text: str) -> Column:
    """Different names in double square brackets, in lower case and with single spaces; none for null."""
    found = F.regexp_extract_all(F.col(text), F.lit(r"\[\[([^\[\]]*)\]\]"), 1)
    tidy = F.transform(found, lambda name: F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " "))))
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(tidy, lambda name: name != ""))), F.array().cast("array<string>"))


def words_and_phrases(chunks: DataFrame, key_cols: list[str], text_col: str = "text", lift: float = LIFT, together: int = TOGETHER) -> DataFrame:
    """(chunk key..., term): words of each text, neighbours joined to one term where they belong together.

    Two words belong together if they stand side by side ``together`` times or more and ``lift`` times as often as their own
    frequencies suggest. Longer phrases are chains of such pairs. Punctuation separates.
    """
    parts = chunks.select(*key_cols, F.posexplode(F.split(text_col, r"[^\p{L}\p{N}\s'’-]+")).alias("_part", "_text"))
    words = cut_lineage(parts.select(*key_cols, "_part", F.posexplode(tx.word_tokens("_text")).alias("_at", "word")))
    place = Window.partitionBy(*key_cols, "_part").orderBy("_at")
    pairs = words.withColumn("before", F.lag("word").over(place))
    seen = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = words.count()
    usual = F.col("n") * F.col("before_n") / F.lit(float(max(total, 1)))
    phrases = (
        pairs.where("before is not null").groupBy("before", "word").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= together)
        .join(seen, "word").join(seen.toDF("before", "before_n"), "before").where(F.col("pairs") >= lift * usual)
        .select("before", "word", F.lit(1).alias("joined")))
    runs = pairs.join(phrases, ["before", "word"], "left").withColumn(
        "run", F.sum(F.when(F.col("joined").isNull(), 1).otherwise(0)).over(place))
    return runs.groupBy(*key_cols, "_part", "run").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("_at", "word")))["word"], " ").alias("term")).select(*key_cols, "term")


def entity_mentions(chunks: DataFrame, key_cols: list[str], text_col: str = "text", min_len: int = 4,
                    extract: Callable[[str], list[str]] | None = None) -> DataFrame:
    """(chunk key..., entity): each entity once per chunk, if two chunks or more have it.

    Entities are the terms of ``min_len`` characters or more, or what ``extract`` finds in a text.
    """
    if extract is None:
        terms = words_and_phrases(chunks, key_cols, text_col).withColumnRenamed("term", "entity").where(F.length("entity") >= min_len)
    else:
        @F.pandas_udf("array<string>")
        def found(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: list(extract(text or "")))

        terms = chunks.select(*key_cols, F.explode(found(text_col)).alias("entity")).where("entity <> ''")
    toks = cut_lineage(terms.distinct())
    keep = toks.groupBy("entity").count().where("count >= 2")
    return toks.join(keep.select("entity"), "entity", "left_semi")


def entity_graph(mentions: DataFrame, key_cols: list[str]) -> DataFrame:
    """Undirected edges src < dst with weight = chunks that mention both.

    A chunk's entities are gathered (a chunk is a short text) and paired within the row, so only
    the pairs are shuffled, summed per task before.
    """
    chunks = mentions.groupBy(*key_cols).agg(F.sort_array(F.collect_set("entity")).alias("_entities"))
    pairs = chunks.select("_entities", F.posexplode("_entities").alias("_at", "src")).select(
        "src", F.explode(F.slice("_entities", F.col("_at") + 2, F.size("_entities"))).alias("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def name_pairs(names: DataFrame, key: str = "names") -> DataFrame:
    """The other columns of ``names`` with ``name_a`` and ``name_b``: every two of a row's sorted ``names``, the lesser first."""
    others = [c for c in names.columns if c != key]
    first = names.select(*others, key, F.posexplode(key).alias("_at", "name_a"))
    return first.select(*others, "name_a", F.explode(F.slice(key, F.col("_at") + 2, F.size(key))).alias("name_b"))


def connections(links: DataFrame, pairs: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Shortest chain of links between the two names of each pair.

    ``links`` has ``name_a``, ``name_b`` and ``source``, the evidence for the link; the least source of a link counts. ``pairs`` has
    ``name_a`` and ``name_b``, which differ. Returns the pairs that are connected, by ``max_hops`` links at most if given, with ``hops``, ``path`` (the names, both ends
    included; of several chains the one that sorts first) and ``sources`` of its links.

    Pairs that are linked themselves are found first. For the others the search goes out from both ends in turn, one link at a time,
    until they meet: each side only sees names within half the distance. A name that ends several pairs is searched from once. Every name
    reached keeps its first path, and a pair is dropped as soon as it is connected or one end has no new names left. Meanwhile names are
    numbers in the order of the names. Neighbours travel as arrays of numbers and are only spread out where they are compared, and the
    evidence is looked up for the chains found.
    """
    pair, ends = ["name_a", "name_b"], ["at", "next"]
    once = links.groupBy(*pair).agg(F.min("source").alias("source"))
    named = once.toDF(*ends, "source").unionByName(once.toDF("next", "at", "source")).groupBy(*ends).agg(F.min("source").alias("source"))
    names = cut_lineage(links.select(F.explode(F.array(*pair)).alias("name")).distinct())
    by_name = names.repartitionByRange(1 + names.count() // PART, "name").sortWithinPartitions("name")
    numbers = cut_lineage(by_name.withColumn("id", F.monotonically_increasing_id()))

    def part(number: str) -> Column:  # the partition a name was numbered in
        return F.shiftright(number, 33).alias("part")

    def numbered(df: DataFrame, columns: list[str]) -> DataFrame:
        for column in columns:  # a name without links has no number and leads nowhere
            df = df.join(numbers.toDF(column, "_id"), column).drop(column).withColumnRenamed("_id", column)
        return df

    sourced = cut_lineage(numbered(named, ends))
    around = cut_lineage(sourced.groupBy("at", part("next")).agg(F.collect_list("next").alias("next")))
    known = cut_lineage(numbered(pairs.select(*pair).distinct(), pair).select(*pair))
    found = cut_lineage(known.join(sourced.select(*ends).toDF(*pair), pair).select(*pair, F.lit(1).alias("hops"), F.array(*pair).alias("path")))
    known = cut_lineage(known.join(found, pair, "left_anti"))
    fronts = [known.select(F.col(end).alias("end"), F.col(end).alias("at"), F.array(end).alias("path")).distinct() for end in pair]
    latest = list(fronts)  # the last two steps: a neighbour reached before was reached in one of them
    hops = 0
    while max_hops is None or hops < max_hops:
        side, hops = hops % 2, hops + 1
        steps = fronts[side].join(around, "at").select("end", "path", "part", "next", F.lit(True).alias("new"))
        seen = latest[side].select("end", "path", part("at"), F.array("at").alias("next"), F.lit(False).alias("new"))
        each = steps.unionByName(seen).repartition("end", "part").select("end", "path", "part", "new", F.explode("next").alias("at"))
        first = each.groupBy("end", "part", "at").agg(F.min("path").alias("path"), F.bool_and("new").alias("new")).where("new")
        path = F.concat("path", F.array("at")) if side == 0 else F.concat(F.array("at"), "path")
        front = cut_lineage(first.select("end", "at", path.alias("path")))
        latest[side], fronts[side] = fronts[side].unionByName(front), front
        near = [f.groupBy(F.col("end").alias(end), part("at")).agg(F.collect_list("at").alias(f"near_{end}")) for f, end in zip(fronts, pair)]
        shared = known.join(near[0], "name_a").join(near[1], ["name_b", "part"]).select(
            *pair, F.explode(F.array_intersect("near_name_a", "near_name_b")).alias("at"))
        whole = F.concat("path", F.slice("rest", 2, F.size("rest")))
        met = cut_lineage(
            shared.join(fronts[0].toDF("name_a", "at", "path"), ["name_a", "at"]).join(fronts[1].toDF("name_b", "at", "rest"), ["name_b", "at"])
            .groupBy(*pair).agg(F.min(whole).alias("path")).select(*pair, F.lit(hops).alias("hops"), "path"))
        found = found.unionByName(met)
        known = cut_lineage(known.join(front.select(F.col("end").alias(pair[side])), pair[side], "left_semi").join(met, pair, "left_anti").select(*pair))
        if known.isEmpty():
            break
        for i, end in enumerate(pair):
            open_ends = known.select(F.col(end).alias("end"))
            fronts[i], latest[i] = [table.join(open_ends, "end", "left_semi") for table in (fronts[i], latest[i])]
    steps = found.select(*pair, "hops", "path", F.posexplode("path").alias("place", "at")).withColumn("next", F.get("path", F.col("place") + 1))
    told = steps.join(numbers.toDF("name", "at"), "at").join(sourced, ends, "left")
    chain = F.sort_array(F.collect_list(F.struct("place", "name", "source")))
    return told.groupBy(*pair, "hops").agg(chain.alias("chain")).select(
        F.col("chain")[0]["name"].alias("name_a"), F.element_at("chain", -1)["name"].alias("name_b"), "hops",
        F.col("chain.name").alias("path"), F.slice(F.col("chain.source"), 1, F.col("hops")).alias("sources"))


def entity_topics(edges: DataFrame, mentions: DataFrame) -> DataFrame:
    """(entity, topic): every linked entity joined with the one it is most often mentioned with.

    The strength of a link is the share of chunks with either entity that have both. Each entity points to
    its strongest neighbour; as links are ranked alike from both ends, pointers only meet in
    pairs, and following them, twice as far in every step, ends at one pair per topic.
    """
    seen = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("chunks"))
    each = edges.join(seen.toDF("src", "src_chunks"), "src").join(seen.toDF("dst", "dst_chunks"), "dst")
    strength = F.col("weight") / (F.col("src_chunks") + F.col("dst_chunks") - F.col("weight"))
    links = each.select(F.struct(strength.alias("strength"), "weight", "src", "dst").alias("link"))
    ends = links.select("link", F.explode(F.array("link.src", "link.dst")).alias("entity"))
    strongest = ends.groupBy("entity").agg(F.max("link").alias("link"))
    to = cut_lineage(strongest.select(
        "entity", F.when(F.col("entity") == F.col("link.src"), F.col("link.dst")).otherwise(F.col("link.src")).alias("topic")))
    back = to.select(F.col("entity").alias("topic"), F.col("topic").alias("entity"))
    heads = to.join(back, ["entity", "topic"]).where("entity < topic").select("entity", F.col("entity").alias("head"))
    to = cut_lineage(to.join(heads, "entity", "left").select("entity", F.coalesce("head", "topic").alias("topic")))
    while True:
        further = cut_lineage(to.join(to.toDF("topic", "next"), "topic").select("entity", F.col("next").alias("topic"), (F.col("next") != F.col("topic")).alias("moved")))
        to = further.select("entity", "topic")
        if further.where("moved").isEmpty():
            return to


def topic_summary(topics: DataFrame, mentions: DataFrame, key_cols: list[str], top: int = 10) -> DataFrame:
    """What each topic covers: its size, its ``top`` entities by chunks, and the chunk that mentions most of them.

    A topic is named by its first entity. ``chunks`` counts the chunks with any entity of the topic.
    """
    found = cut_lineage(mentions.join(topics, "entity"))
    per_entity = found.groupBy("topic", "entity").agg(F.count(F.lit(1)).alias("chunks"))
    best = Window.partitionBy("topic").orderBy(F.desc("chunks"), "entity")
    leading = per_entity.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    names = leading.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "entity")))["entity"].alias("entities"))
    sizes = per_entity.groupBy("topic").agg(F.count(F.lit(1)).alias("n_entities"))
    per_chunk = found.groupBy("topic", *key_cols).agg(F.count(F.lit(1)).alias("hits"))
    cited = per_chunk.groupBy("topic").agg(
        F.count(F.lit(1)).alias("chunks"), F.min(F.struct((-F.col("hits")).alias("order"), *key_cols)).alias("first"))
    return sizes.join(names, "topic").join(cited, "topic").select(
        F.col("entities")[0].alias("topic"), "n_entities", "chunks", "entities", *[F.col(f"first.{c}").alias(c) for c in key_cols])
