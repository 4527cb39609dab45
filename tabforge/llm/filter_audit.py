"""What each document filter removes, alone and after the others, in every order.

Filters overlap, so what one removes depends on those before it. Each filter has
a stored table of the rows that fail it. The rows that outlast a set of filters
are found by left-anti joins with those tables, labelled ones by left-semi joins.
An order matters only through the set of filters before each step, so the counts
of the sets answer all orders.

Rows are dealt by a number of their own, so that no language, source or text
gathers in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabforge.llm.common import read_table, with_values_per_key
from tabforge.storage import cut_lineage, fresh_dir

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"


def measured_documents(docs: DataFrame) -> DataFrame:
    """(row, doc_id, part, fails, digest) of every row of ``docs`` (doc_id, text, lang).

    ``row`` numbers the rows, as ids may repeat or be null; ``fails`` lists the
    filters that the text fails by itself: A short, B repetitive, C too many
    capitals, D symbols. ``digest`` is the text's SHA-256. A null text counts as
    empty, a null language as the part ''.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select(
        "*", words.alias("words"), F.length("text").alias("chars"),
        F.length(F.regexp_replace("text", "[A-Z]+", "")).alias("others"),
    )
    failures = {
        "A": F.size("words") < MIN_WORDS,
        "B": F.size(F.array_distinct("words")) * 100 < F.size("words") * MIN_DISTINCT_PERCENT,
        "C": (F.col("chars") - F.col("others")).cast("long") * 100 > F.col("chars").cast("long") * MAX_CAPITALS_PERCENT,
        "D": F.col("text").rlike(SYMBOLS),
    }
    return counted.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "part",
        F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in failures.items()])).alias("fails"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
    )


def failing_rows(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All rows of ``docs`` as (row, doc_id, part), and those that fail each filter.

    Filter E fails a row if a smaller id has the same text; a row without an id
    neither fails it nor counts as smaller. All tables are stored.
    """
    spark = docs.sparkSession
    measured = cut_lineage(measured_documents(docs), "measured-documents")
    rows = measured.select("row", "doc_id", "part")
    repeated = (
        measured.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    later = with_values_per_key(measured.drop("fails"), repeated, "digest", "copies").where("doc_id > first_id")
    path = fresh_dir(spark, "failing-rows")
    failed = measured.select(*rows.columns, F.explode("fails").alias("filter"))
    failed.unionByName(later.select(*rows.columns, F.lit("E").alias("filter"))).write.partitionBy("filter").parquet(path)
    stored = spark.read.schema(f"{rows.schema.toDDL()}, filter string").parquet(path)
    return rows, {name: stored.where(F.col("filter") == name).select(*rows.columns) for name in FILTERS}


def filter_sets(names: Sequence[str]) -> list[str]:
    """Every set of the filters, as their letters in order."""
    sets = [""]
    for name in names:
        sets += [s + name for s in sets]
    return sets


def outlasting(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` (row, filter, ...) once for every set of filters that it outlasts,
    named in ``before``; sets with the row's own ``filter`` are left out.

    Rows are dealt once and stay in place through all joins. The failing rows are
    hashed rather than sorted, as a sort would have to hold each row once per set.
    """
    sets = F.array(*map(F.lit, filter_sets(list(failing))))
    others = F.filter(sets, lambda s: (F.col("filter") == "") | ~F.contains(s, F.col("filter")))
    left = rows.repartition("row").withColumn("before", F.explode(others))
    for name, failed in failing.items():
        ids = failed.select(F.col("row").alias("failed_row")).hint("shuffle_hash")
        left = left.join(ids, (F.col("row") == F.col("failed_row")) & F.contains("before", F.lit(name)), "left_anti")
    return left


def audit(rows: DataFrame, failing: Mapping[str, DataFrame], labelled: Mapping[str, DataFrame]) -> DataFrame:
    """One row per part, order of the filters and step, with what that step does.

    ``rows`` (row, doc_id, part) are all rows and ``failing`` those that fail each
    filter, named by one letter. Columns: part, filter_order, step (from 1), kept,
    removed, redundant (fails this filter, removed before), unique_fails (fails no
    other), one per entry of ``labelled`` (removed rows whose doc_id is in that
    table), and shapley (removed by this filter, summed over all orders). Without
    rows there is no part and the result is empty.
    """
    removed = None
    for name, failed in failing.items():
        own = failed.withColumn("filter", F.lit(name))
        removed = own if removed is None else removed.unionByName(own)
    counted = rows.select("row", "part", F.lit("").alias("filter"), F.lit("kept").alias("measure"))
    counted = counted.unionByName(removed.select("row", "part", "filter", F.lit("removed").alias("measure")))
    for measure, ids in labelled.items():
        hit = removed.join(ids.select("doc_id"), "doc_id", "left_semi")
        counted = counted.unionByName(hit.select("row", "part", "filter", F.lit(measure).alias("measure")))

    def key(measure, name, before):
        return F.concat_ws(":", measure, name, before)

    counts = outlasting(counted, failing).groupBy("part", "measure", "filter", "before").agg(F.count(F.lit(1)).alias("n"))
    by_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct(key(F.col("measure"), F.col("filter"), F.col("before")), "n"))).alias("counts"))

    def count(measure, name, letters):
        """The count for a set of filters, given as letters in any order."""
        before = F.array_join(F.array_sort(F.split(letters, "")), "")
        return F.coalesce(F.element_at("counts", key(F.lit(measure), name, before)), F.lit(0)).cast("long")

    orders = ["".join(order) for order in permutations(sorted(failing))]
    steps = by_part.select("part", "counts", F.explode(F.array(*map(F.lit, orders))).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(failing)))).alias("step"))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn(
        "before", F.expr("left(filter_order, step - 1)"))
    name, before, none = F.col("filter"), F.col("before"), F.lit("")
    result = steps.select(
        "part", "filter_order", "step", "filter",
        count("kept", none, F.concat(before, name)).alias("kept"),
        count("removed", name, before).alias("removed"),
        (count("removed", name, none) - count("removed", name, before)).alias("redundant"),
        count("removed", name, F.replace("filter_order", name, none)).alias("unique_fails"),
        *[count(measure, name, before).alias(measure) for measure in labelled],
    )
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, by language."""
    rows, failing = failing_rows(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels")
    return audit(rows, failing, {
        "good_lost": labels.where("quality = 1"),
        "toxic_lost": labels.where("toxic = 1"),
    })
