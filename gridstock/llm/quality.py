"""Document quality rules with thresholds that adapt to each language and source.

Each document gets a few measures that vary in any text: the share of punctuation and symbols, how much the same words return,
the share of capitals and the length of words. KLL quantile sketches keep their spread per language and source. A document is
rejected when a measure lies far above its group's median; how far is read off the values below the median, which faulty
documents don't reach while they are a minority. Sketches merge: the fewer documents a source has, the more its quantiles lean on
its language's, and a source whose typical document would itself be unusual for the language is held to the language's limit.
Everything runs as SQL functions; sketches are built map-side, so a source that holds most rows is no burden.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.session import new_work_dir
from gridstock.sinks.tables import stage_parquet
from gridstock.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 3
SKETCH_SIZE = 1024
MEASURES = ["mark_share", "sameness", "capital_share", "word_length"]
# How many times the distance from the 5% quantile to the median a measure may exceed the median.
REACH = 8.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in the text."""

    def windows(hashes: Column) -> Column:
        hashed = lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]).alias("h"), i.alias("at"))
        return F.when(F.size(hashes) > WINDOW, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), hashed)))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), lambda ordered: _let(repeated_starts(ordered), covered)))
    return F.coalesce(found, F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def text_measures(text: Column) -> Column:
    """Struct of word and symbol counts of one text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    return _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\p{Z}\s]")).cast("long").alias("n_marks"),
            F.size(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))).cast("long").alias("n_distinct"),
        ),
    )


def _measures(m: str) -> dict[str, Column]:
    chars, words = F.greatest(F.col(f"{m}.word_chars"), F.lit(1)), F.greatest(F.col(f"{m}.n_words"), F.lit(2))
    return {
        "mark_share": F.col(f"{m}.n_marks") / chars,
        # 0 if all words differ, 1 if all are the same; logarithms make texts of any length comparable.
        "sameness": 1 - F.log(F.greatest(F.col(f"{m}.n_distinct"), F.lit(1))) / F.log(words),
        "capital_share": F.col(f"{m}.n_capitals") / chars,
        "word_length": chars / words,
    }


def group_limits(measured: DataFrame, prior_rows: int) -> DataFrame:
    """Per ``lang`` and ``source``, each measure's usual value ``mid_*`` and its ``spread_*``, from quantile sketches.

    A source's quantiles are averaged with its language's, which weigh as much as ``prior_rows`` documents. No spread is less
    than the languages' average, so that a group made up of copies doesn't condemn everything else.
    """
    quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
    quantiles = lambda prefix: [quantile(c, q).alias(f"{prefix}_{name}_{c}") for c in MEASURES for name, q in (("low", 0.05), ("mid", 0.5))]
    per_group = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(c) for c in MEASURES])
    sketches = stage_parquet(per_group, new_work_dir(measured.sparkSession, "quality_sketches"))
    own = sketches.select("lang", "source", "n", *quantiles("own")).alias("g")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(c, SKETCH_SIZE).alias(c) for c in MEASURES])
    per_lang = merged.select("lang", *quantiles("all")).alias("l")
    weight = F.col("n") / (F.col("n") + prior_rows)

    def limit(c: str) -> list[Column]:
        least = per_lang.agg(F.avg(F.col(f"all_mid_{c}") - F.col(f"all_low_{c}"))).scalar()
        low, mid = F.col(f"all_low_{c}"), F.col(f"all_mid_{c}")
        usual = F.col(f"own_mid_{c}") <= mid + REACH * F.greatest(mid - low, least)
        lean = lambda name: F.when(usual, weight * F.col(f"own_{name}_{c}") + (1 - weight) * F.col(f"all_{name}_{c}")).otherwise(F.col(f"all_{name}_{c}"))
        return [lean("mid").alias(f"mid_{c}"), F.greatest(lean("mid") - lean("low"), least).alias(f"spread_{c}")]

    both = own.join(per_lang, F.col("g.lang").eqNullSafe(F.col("l.lang")))
    return both.select("g.lang", "g.source", *[column for c in MEASURES for column in limit(c)])


def judge_quality(docs: DataFrame, keep: list[str], least_words: int = 50, most_repeat_percent: int = 50, prior_rows: int = 200) -> DataFrame:
    """Columns ``keep`` of ``docs(text, lang, source, ...)`` with struct ``quality``: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``least_words`` words or with more than ``most_repeat_percent`` of their
    words in repeated windows. ``kept`` is false for these and for texts with a measure above their group's limit. As many
    characters as ``REACH`` beyond the usual never condemn a text.
    Null languages and sources form groups of their own; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    store = f"{new_work_dir(spark, 'quality')}/measured"
    measured = docs.select(F.struct(*keep).alias("row"), "lang", "source", text_measures(F.col("text")).alias("m"))
    measured.select("*", *[v.alias(k) for k, v in _measures("m").items()]).write.parquet(store)
    stored = spark.read.parquet(store)
    repeated = 100 * F.col("m.n_repeat_words") > most_repeat_percent * F.col("m.n_words")
    base = (F.col("m.n_words") < least_words) | repeated
    usual = F.lit(True)
    for c in MEASURES:
        spread = F.greatest(F.col(f"spread_{c}"), 1 / F.greatest(F.col("m.word_chars"), F.lit(1)))
        usual = usual & (F.col(c) <= F.col(f"mid_{c}") + REACH * spread)
    # Stored, the limits have a known size: while that is small the texts aren't shuffled to meet them.
    limits = stage_parquet(group_limits(stored, prior_rows), new_work_dir(spark, "quality_limits")).alias("t")
    joined = stored.alias("s").join(limits, F.col("s.lang").eqNullSafe(F.col("t.lang")) & F.col("s.source").eqNullSafe(F.col("t.source")), "left")
    return joined.select("row.*", F.struct("m.*", base.alias("base_failed"), (~base & usual).alias("kept")).alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals", "n_marks", "n_distinct"]
    return judged.select("doc_id", *[f"quality.{c}" for c in columns])
