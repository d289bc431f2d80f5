"""URL filtering with explicit rules, falling back to a per-host tree of path templates when no rule matches.

A host's paths form a tree of segments. Variable segments become wildcards, sibling branches with similar label
distributions are merged, and each leaf is a template such as `/*/{n}.html`. If almost all of a template's labelled
pages are bad, all of its pages are blocked, labelled or not. Implemented entirely in Spark SQL.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.steps import drop_scratch_tables, settle
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import ScratchTable

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?i)(?<![a-z0-9])([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![a-z0-9])"
_PARENT_KEYS = ["host", "template"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the path prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates."""

    # Segments with fewer than `rare_pages` pages are variable if their parent has at least `min_fanout` of them.
    rare_pages: int = 3
    min_fanout: int = 10
    # A branch is merged with its most-labelled sibling if their two-proportion z-score is below this threshold.
    similar_z: float = 2.58
    # Segments beyond this depth collapse to `**` once expanding them can no longer change any purity.
    depth: int = 6
    # Purity is the fraction of bad labels, smoothed with `prior_labels` pseudocounts of which `prior_bad` are bad.
    prior_labels: float = 4.0
    prior_bad: float = 1.0
    reject_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify every row of `pages` (`page_id`, `url`, and `bad`: true, false, or null if unlabelled).

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. The longest matching rule
    applies, and block takes precedence over allow on ties. Its verdict also serves as the page's label for the
    template tree, which classifies the remaining pages.

    A null URL, or one without `://`, gets an empty host and path, which form a regular template. A template
    without labels has the prior purity and is allowed. Duplicate rows are each counted and returned.
    """
    parsed = pages.select(
        "page_id", F.col("bad").cast("boolean"), *_parse_host_and_path("url")
    )
    with_rules = parsed.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.*",
        _normalize_path("path").alias("shape"),
        F.coalesce(F.col("fit.verdict") == BLOCK, "bad").alias("bad"),
    )
    with_rules = settle(with_rules).rows
    scored = lookup_join(
        with_rules,
        settle(build_path_templates(with_rules, settings)),
        ["host", "shape"],
    )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def build_path_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template` and its `purity` for each `host` and `shape` (normalized path) in `pages`.

    `pages` must also have a `bad` column. The tree is built one level at a time over the distinct shapes, using
    only aggregations and joins, so even a skewed host with a third of all pages is never processed in one task.
    """
    shape_counts = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    segments = _segments_after(F.split("shape", "/"), 1)
    shapes = settle(
        shape_counts.withColumns({"segments": segments, "template": F.lit("")})
    )
    max_depth = shapes.rows.agg(F.max(F.size("segments"))).first()[0] or 0
    for _ in range(min(max_depth, settings.depth)):
        previous = shapes
        shapes = settle(_expand_one_level(shapes.rows, settings))
        drop_scratch_tables(previous)
    leaves = (
        _expand_templates(shapes, settings)
        if max_depth > settings.depth
        else shapes.rows
    )
    purity = (F.sum("bad") + settings.prior_bad) / (
        F.sum("labelled") + settings.prior_labels
    )
    purities = settle(leaves.groupBy(*_PARENT_KEYS).agg(purity.alias("purity")))
    return lookup_join(leaves.select("shape", *_PARENT_KEYS), purities, _PARENT_KEYS)


def _expand_templates(shapes: ScratchTable, settings: TreeSettings) -> DataFrame:
    """Repeatedly expand each labelled template whose remaining segments diverge. Drops the `shapes` scratch table.

    The common prefix of a template's shapes is appended at once, so only branch points cost an iteration.
    """
    has_segments, leaves = F.size("segments") > 0, []
    min_max = F.min("segments").alias("low"), F.max("segments").alias("high")
    prefix_len = (
        F.array_position(
            F.zip_with("low", "high", lambda low, high: low.eqNullSafe(high)), False
        ).cast("int")
        - 1
    )
    leaf_template = F.concat("template", F.when(has_segments, "/**").otherwise(""))
    prefix_updates = {
        "template": F.concat_ws(
            "/", "template", F.slice("segments", 1, F.col("shared"))
        ),
        "segments": _segments_after(F.col("segments"), F.col("shared")),
    }
    while True:
        suffixes = (
            shapes.rows.filter(has_segments)
            .groupBy(*_PARENT_KEYS)
            .agg(*min_max, F.sum("labelled").alias("labelled"))
        )
        branch_points = settle(
            suffixes.filter("labelled > 0 AND low != high").select(
                *_PARENT_KEYS, prefix_len.alias("shared")
            )
        )
        joined = lookup_join(shapes.rows, branch_points, _PARENT_KEYS, "left")
        can_expand = has_segments & F.col("shared").isNotNull()
        leaves.append(
            settle(
                joined.filter(~can_expand)
                .withColumn("template", leaf_template)
                .drop("segments", "shared")
            ).rows
        )
        if branch_points.rows.isEmpty():
            drop_scratch_tables(shapes, branch_points)
            return reduce(DataFrame.union, leaves)
        previous = shapes
        shapes = settle(
            _expand_one_level(
                joined.filter(can_expand).withColumns(prefix_updates).drop("shared"),
                settings,
            )
        )
        drop_scratch_tables(previous, branch_points)


def _expand_one_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append the next segment to each template, or `*` if the segment is variable or merged with a sibling."""
    shapes = shapes.withColumns(
        {
            "segment": F.get("segments", 0),
            "segments": _segments_after(F.col("segments"), 1),
        }
    )
    sums = [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]
    branches = settle(
        shapes.filter("segment IS NOT NULL")
        .groupBy(*_PARENT_KEYS, "segment")
        .agg(*sums)
    ).rows
    is_rare = F.col("pages") < settings.rare_pages
    parents = branches.groupBy(*_PARENT_KEYS).agg(
        F.count_if(is_rare).alias("rare_branches"),
        F.max(F.struct("labelled", "segment", "bad")).alias("lead"),
    )
    is_variable = is_rare & (F.col("rare_branches") >= settings.min_fanout)
    is_similar = (F.col("segment") != F.col("lead.segment")) & (
        _sibling_z_score() < settings.similar_z
    )
    # A merge wildcards both the branch and `lead`, its most-labelled sibling. `lead` never merges with itself.
    to_replace = F.when(is_variable, F.array("segment")).when(
        is_similar, F.array("segment", "lead.segment")
    )
    wildcards = lookup_join(branches, settle(parents), _PARENT_KEYS).select(
        *_PARENT_KEYS, F.explode(to_replace).alias("segment")
    )
    wildcards = settle(wildcards.distinct().withColumn("wildcard", F.lit("*")))
    with_wildcards = lookup_join(shapes, wildcards, [*_PARENT_KEYS, "segment"], "left")
    extended_template = F.concat_ws("/", "template", F.coalesce("wildcard", "segment"))
    return with_wildcards.withColumn("template", extended_template).drop(
        "segment", "wildcard"
    )


def _segments_after(segments: Column, count: Column | int) -> Column:
    return F.slice(segments, count + 1, F.size(segments))


def _sibling_z_score() -> Column:
    """Return the absolute z-score between the bad-label rates of a branch and its `lead`, or null if unlabelled."""
    n_branch = F.nullif("labelled", F.lit(0))
    n_lead = F.nullif("lead.labelled", F.lit(0))
    pooled_rate = (F.col("bad") + F.col("lead.bad")) / (n_branch + n_lead)
    rate_diff = F.abs(F.col("bad") / n_branch - F.col("lead.bad") / n_lead)
    return rate_diff / F.greatest(
        F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_lead)),
        F.lit(1e-12),
    )


def _parse_host_and_path(url_col: str) -> list[Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _normalize_path(path_col: str) -> Column:
    """Replace UUIDs and long hexadecimal strings in the path with `{id}`, and numbers with `{n}`."""
    return F.regexp_replace(
        F.regexp_replace(path_col, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
