"""Allow and block decisions for URLs, by rules and by learnt path templates.

Rules name a host with its subdomains and a path prefix; the longest fitting
rule decides. URLs without a rule are judged by a tree of path templates. Per
host, numbers in a segment become ``#``, and where a branch has many values
that hardly repeat, the segment becomes ``*``. URLs decided by a rule serve as
labels. A template's share of blocked URLs is smoothed towards the branch above
it, and a template that does not differ from that branch beyond chance is
merged into it. Above a host's own branches stand the same templates over all
hosts, so hosts without a labelled URL are judged too.

Everything is DataFrame and SQL functions. Counts are pre-aggregated per
distinct path, so a host with very many pages is reduced before any shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import read_table
from tabforge.storage import cut_lineage

#: Host and path prefix, and the decision.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Fewest segments that a template keeps; what follows them is one last segment.
LEAST_DEPTH = 3
#: A branch is variable with more values than this that occur less than twice on average.
MAX_VALUES = 16
MIN_REPEATS = 2
#: Labelled URLs that the branch above counts for, and deviations that chance explains.
SMOOTHING = 4.0
CHANCE = 2.0
BLOCK_PURITY = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://`` and the path up to a query
    or fragment. Both are empty for a null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host and path, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + prefix))
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def template_depth(rules: dict[str, str]) -> int:
    """Segments that templates must keep to tell apart what the longest rule does."""
    return max([LEAST_DEPTH, *(rule.count("/") for rule in rules)])


def _segments(path: Column, depth: int) -> list[Column]:
    """The first segments with numbers as ``#``, and the rest as one."""
    parts = F.split(F.regexp_replace(path, r"[0-9]+", "#"), "/")
    first = [F.coalesce(F.get(parts, F.lit(i)), F.lit("")) for i in range(1, depth + 1)]
    return [*first, F.when(F.size(parts) > depth + 1, "**").otherwise("")]


def _templates(paths: DataFrame, names: list[str]) -> DataFrame:
    """``paths`` with a template t1, t2, ... for its segments s1, s2, ..."""
    out = paths.withColumns({f"t{i}": F.col(n) for i, n in enumerate(names, 1)})
    for depth in range(1, len(names)):
        above, own = ["host", *(f"t{i}" for i in range(1, depth))], f"t{depth}"
        values = out.groupBy(*above, own).agg(F.sum("n").alias("n"))
        variable = (
            values.groupBy(*above).agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("n"))
            .where((F.col("values") > MAX_VALUES) & (F.col("n") < MIN_REPEATS * F.col("values")))
            .select(*above, F.lit("*").alias("wildcard"))
        )
        out = out.join(variable, above, "left").withColumn(own, F.coalesce("wildcard", own)).drop("wildcard")
    return out


def _purity(templates: DataFrame, whole: list[str]) -> DataFrame:
    """(host, t1, ..., blocked_share) per template, smoothed from the top down."""
    out = templates.groupBy("host", *whole).agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    total = templates.agg(F.sum("labelled"), F.sum("blocked")).first()
    out = out.withColumn("share", F.lit((total[1] or 0) / (total[0] or 1)))
    for branch in (["t1"], whole, ["host", "t1"], ["host", *whole]):
        sums = out.groupBy(*branch).agg(F.sum("labelled").alias("own"), F.sum("blocked").alias("own_blocked"))
        chance = CHANCE * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("own"))
        alike = (F.col("own") == 0) | (F.abs(F.col("own_blocked") / F.col("own") - F.col("share")) <= chance)
        smoothed = (F.col("own_blocked") + SMOOTHING * F.col("share")) / (F.col("own") + SMOOTHING)
        out = (
            out.join(sums, branch)
            .withColumn("share", F.when(alike, F.col("share")).otherwise(smoothed))
            .drop("own", "own_blocked")
        )
    return out.select("host", *whole, F.col("share").alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, depth: int | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    ``rule`` is null where none fits; then the template decides. A null URL and
    one without ``://`` have an empty host and path, which is a template of its
    own. If no rule fits any URL, all are allowed. Repeated rows are judged
    each; other columns are ignored, and an empty table gives an empty result.

    Templates tell apart the first ``depth`` segments of a path, by default as many
    as the longest rule names, three at least: no label depends on later ones.
    """
    rules = RULES if rules is None else rules
    depth = depth or template_depth(rules)
    names, whole = ([f"{kind}{i}" for i in range(1, depth + 2)] for kind in "st")
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, decision in rules.items():
        decided = F.when(F.col("rule") == rule, decision).otherwise(decided)
    parsed = parsed.withColumn("decided", decided).withColumns(dict(zip(names, _segments(F.col("path"), depth))))
    paths = cut_lineage(
        parsed.groupBy("host", *names).agg(
            F.count(F.lit(1)).alias("n"), F.count("decided").alias("labelled"),
            F.count_if(F.col("decided") == "block").alias("blocked"),
        ),
        "url-paths",
    )
    templates = cut_lineage(_templates(paths, names), "url-templates")
    judged = templates.join(_purity(templates, whole), ["host", *whole]).select("host", *names, "blocked_share")
    learnt = F.when(F.col("blocked_share") >= BLOCK_PURITY, "block").otherwise("allow")
    return parsed.join(judged, ["host", *names], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", learnt).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
