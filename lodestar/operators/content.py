"""Content-quality checks of generated posts: rubric, structure, readability,
topic coverage, near copies, grounding in source notes, audit sampling.

Per-post measures are column expressions over the whole body. Checks that compare
texts (near copies, grounding) explode to n-gram rows and join on them, so no post is
ever compared with all others and long texts spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import text as tx
from lodestar.session import cut_lineage

RUBRIC_FIELDS = ("relevance", "structure", "grounding", "readability")


def rubric_min(col: str = "rubric"):
    return F.least(*[F.col(f"{col}.{f}") for f in RUBRIC_FIELDS])


def rubric_flags(posts: DataFrame, threshold: int = 3) -> DataFrame:
    """Least non-null rubric score per post and whether it is below ``threshold``."""
    m = rubric_min()
    return posts.select("post_id", m.cast("int").alias("min_score"), (m < F.lit(threshold)).alias("flagged"))


def structure_checks(posts: DataFrame, min_words: int = 500, max_words: int = 900) -> DataFrame:
    """Word count, whether it lies in [min_words, max_words], and presence of a heading."""
    wc = tx.count_matches("body", tx.NON_SPACE_RUN)
    return posts.select(
        "post_id",
        wc.alias("word_count"),
        wc.between(min_words, max_words).alias("in_band"),
        F.coalesce(F.col("body").rlike(tx.HEADING_LINE), F.lit(False)).alias("has_heading"),
    )


def readability(posts: DataFrame) -> DataFrame:
    """Flesch reading ease: 206.835 - 1.015 words/sentences - 84.6 syllables/words."""
    words = tx.extract_all("body", tx.LETTER_RUN)
    syllables = F.aggregate(
        F.transform(words, lambda w: F.greatest(F.lit(1), F.regexp_count(w, F.lit(tx.VOWEL_RUN)))),
        F.lit(0), lambda a, x: a + x,
    )
    out = posts.select(
        "post_id",
        F.size(words).cast("int").alias("words"),
        F.greatest(F.lit(1), tx.count_matches("body", tx.SENTENCE_MARK_RUN)).cast("int").alias("sentences"),
        syllables.cast("int").alias("syllables"),
    )
    return out.withColumn(
        "flesch",
        F.when(
            F.col("words") > 0,
            F.lit(206.835) - F.lit(1.015) * F.col("words") / F.col("sentences")
            - F.lit(84.6) * F.col("syllables") / F.col("words"),
        ),
    )


def keyword_coverage(posts: DataFrame, sheet: DataFrame, min_len: int = 4) -> DataFrame:
    """Share of the post's topic keywords (distinct tokens of >= min_len chars) found in its body."""
    topics = sheet.select("row_index", "topic")
    kw = F.array_distinct(F.filter(tx.word_tokens("topic"), lambda t: F.length(t) >= min_len))
    joined = posts.select("post_id", "row_index", "body").join(topics, "row_index", "left").withColumn(
        "_kw", F.when(F.col("topic").isNotNull(), kw).otherwise(F.array().cast("array<string>"))
    )
    n_kw = F.size("_kw")
    found = F.size(F.array_intersect(F.col("_kw"), F.array_distinct(tx.word_tokens("body"))))
    return joined.select(
        "post_id",
        n_kw.cast("int").alias("n_keywords"),
        F.when(n_kw > 0, found).cast("int").alias("n_found"),
        F.when(n_kw > 0, found / n_kw).alias("coverage"),
    )


def near_duplicates(posts: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """Every pair post_a < post_b whose body shingle sets have Jaccard >= threshold.

    Exact, by prefix filtering: with shingles of each post ordered by a global order
    (rarest first), two sets with Jaccard >= t must share one of the first
    ``n - ceil(t n) + 1`` shingles of each. Candidate pairs come from an equi-join on
    those prefix shingles only. Posts only meet others of about their length, which also splits the keys of frequent
    shingles, and only where the shingles left after the shared one suffice for the threshold. The exact
    Jaccard of the candidates is then counted by joining shingles. Of posts
    with the same body only the first is compared; its pairs hold for the others.
    """
    copies = posts.select("post_id", F.sha2("body", 256).alias("_body"))
    firsts = copies.groupBy("_body").agg(F.min("post_id").alias("first"))
    copies = cut_lineage(copies.join(firsts, "_body").select("first", "post_id"))
    toks = posts.join(firsts.select(F.col("first").alias("post_id")), "post_id", "left_semi").select("post_id", tx.space_tokens("body").alias("_tok"))
    # the shingle table feeds five joins below: write it once
    sh = cut_lineage(
        toks.select("post_id", F.explode(F.array_distinct(tx.safe_ngrams(F.col("_tok"), shingle))).alias("_s"))
        .select("post_id", F.unhex(F.md5("_s")).alias("sh"))
    )
    sizes = sh.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    df = sh.groupBy("sh").agg(F.count(F.lit(1)).alias("_df"))
    ranked = sh.join(df, "sh").join(sizes, "post_id").withColumn(
        "_r", F.row_number().over(Window.partitionBy("post_id").orderBy("_df", "sh"))
    )
    prefix = ranked.where(
        F.col("_r") <= F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - F.lit(1e-9)) + 1
    ).withColumn("size", F.floor(F.log("n") / (1e-9 - math.log(threshold)))).select("post_id", "sh", "n", "_r", "size")
    # sizes of a pair are equal or neighbours
    a = prefix.withColumn("size", F.explode(F.array("size", F.col("size") + 1))).alias("a")
    b = prefix.alias("b")
    left = F.least(F.col("a.n") - F.col("a._r"), F.col("b.n") - F.col("b._r")) + 1
    cand = (
        a.join(b, (F.col("a.sh") == F.col("b.sh")) & (F.col("a.size") == F.col("b.size"))
               & (F.struct("a.n", "a.post_id") < F.struct("b.n", "b.post_id")))
        .where(F.col("a.n") >= F.lit(threshold) * F.col("b.n") - F.lit(1e-9))
        .where(left >= F.lit(threshold / (1 + threshold)) * (F.col("a.n") + F.col("b.n")) - F.lit(1e-9))
        .select(F.col("a.post_id").alias("post_a"), F.col("b.post_id").alias("post_b"),
                F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
        .distinct()
    )
    sa = sh.select(F.col("post_id").alias("post_a"), "sh")
    sb = sh.select(F.col("post_id").alias("post_b"), "sh")
    shared = cand.join(sa, "post_a").join(sb, ["post_b", "sh"]).groupBy("post_a", "post_b", "n_a", "n_b").agg(
        F.count(F.lit(1)).alias("_i")
    )
    jac = F.col("_i") / (F.col("n_a") + F.col("n_b") - F.col("_i"))
    pairs = shared.select("post_a", "post_b", jac.alias("jaccard")).where(F.col("jaccard") >= F.lit(threshold) - 1e-12)
    across = pairs.join(copies.toDF("post_a", "a"), "post_a").join(copies.toDF("post_b", "b"), "post_b").select(
        F.least("a", "b").alias("post_a"), F.greatest("a", "b").alias("post_b"), "jaccard")
    alike = copies.join(sizes, F.col("first") == sizes["post_id"], "left_semi")
    within = alike.toDF("first", "post_a").join(alike.toDF("first", "post_b"), "first").where("post_a < post_b").select(
        "post_a", "post_b", F.lit(1.0).alias("jaccard"))
    return across.unionByName(within)


def groundedness(posts: DataFrame, n: int = 3, support: float = 0.5) -> DataFrame:
    """Share of a post's sentences (>= n tokens) whose distinct n-grams occur in the
    source notes at least ``support`` of the time."""
    with_notes = posts.where(F.col("source_notes").isNotNull()).select("post_id", "body", "source_notes")
    sentences = with_notes.select(
        "post_id", F.posexplode(F.split(F.coalesce("body", F.lit("")), r"[.!?\r\n]")).alias("_sno", "_sent")
    ).withColumn("_tok", tx.word_tokens("_sent")).where(F.size("_tok") >= n)
    sent_grams = sentences.select(
        "post_id", "_sno", F.explode(F.array_distinct(ngrams_col("_tok", n))).alias("g")
    )
    src = with_notes.select("post_id", tx.word_tokens("source_notes").alias("_tok")).select(
        "post_id", F.explode(F.array_distinct(ngrams_col("_tok", n))).alias("g")
    ).withColumn("_hit", F.lit(1))
    per_sentence = sent_grams.join(src, ["post_id", "g"], "left").groupBy("post_id", "_sno").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_hit").alias("_h")
    )
    per_post = per_sentence.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.count_if(F.col("_h") >= F.lit(support) * F.col("_n")).alias("n_supported"),
    )
    out = with_notes.select("post_id").join(per_post, "post_id", "left")
    return out.select(
        "post_id",
        F.coalesce("n_sentences", F.lit(0)).cast("int").alias("n_sentences"),
        F.coalesce("n_supported", F.lit(0)).cast("int").alias("n_supported"),
        F.when(F.col("n_sentences") > 0, F.col("n_supported") / F.col("n_sentences")).alias("groundedness"),
    )


def ngrams_col(tokens: str, n: int):
    return tx.safe_ngrams(F.col(tokens), n)


def audit_sample(posts: DataFrame, percent: int = 8) -> DataFrame:
    """Posts whose MD5 bucket of the id is below ``percent``: repeatable across runs."""
    b = tx.md5_bucket(F.col("post_id").cast("string"), 100)
    return posts.select("post_id", b.alias("bucket")).where(F.col("bucket") < F.lit(percent))


def judge_calibration(posts: DataFrame, threshold: int = 3) -> DataFrame:
    """Agreement and Cohen's kappa between the automatic judge and the human verdict."""
    rows = posts.where(rubric_min().isNotNull() & F.col("human_verdict").isNotNull()).select(
        (rubric_min() >= F.lit(threshold)).alias("a"),
        (F.lower(F.trim("human_verdict")) == F.lit("pass")).alias("h"),
    )
    c = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("a") & F.col("h")).alias("both_pass"),
        F.count_if(~F.col("a") & ~F.col("h")).alias("both_fail"),
        F.count_if(F.col("a") & ~F.col("h")).alias("auto_only"),
        F.count_if(~F.col("a") & F.col("h")).alias("human_only"),
    )
    n = F.col("n").cast("double")
    agree = F.try_divide(F.col("both_pass") + F.col("both_fail"), n)
    pa = F.try_divide(F.col("both_pass") + F.col("auto_only"), n)
    ph = F.try_divide(F.col("both_pass") + F.col("human_only"), n)
    expected = pa * ph + (1 - pa) * (1 - ph)
    return c.select(
        F.col("n").cast("long"), F.col("both_pass").cast("long"), F.col("both_fail").cast("long"),
        F.col("auto_only").cast("long"), F.col("human_only").cast("long"),
        F.when(F.col("n") > 0, agree).alias("agreement"),
        F.when((F.col("n") > 0) & (expected != 1), F.try_divide(agree - expected, 1 - expected)).alias("kappa"),
    )


def review_queue(rubric: DataFrame, structure: DataFrame, dupes: DataFrame, grounded: DataFrame,
                 coverage: DataFrame) -> DataFrame:
    """Posts flagged by any check, with the sorted distinct reasons."""
    reasons = (
        rubric.where(F.col("flagged")).select("post_id", F.lit("rubric").alias("reason"))
        .unionByName(structure.where(~F.col("in_band")).select("post_id", F.lit("length").alias("reason")))
        .unionByName(structure.where(~F.col("has_heading")).select("post_id", F.lit("no_heading").alias("reason")))
        .unionByName(dupes.select(F.col("post_a").alias("post_id"), F.lit("duplicate").alias("reason")))
        .unionByName(dupes.select(F.col("post_b").alias("post_id"), F.lit("duplicate").alias("reason")))
        .unionByName(grounded.where(F.col("groundedness") < 0.5).select("post_id", F.lit("ungrounded").alias("reason")))
        .unionByName(coverage.where(F.col("coverage") < 0.5).select("post_id", F.lit("off_topic").alias("reason")))
    )
    return reasons.groupBy("post_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
