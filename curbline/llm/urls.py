"""URL filtering by host and path allow/block rules, using an equi-join on hash prefixes.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. These
are joined to the rules on the leading bytes of their SHA-256 digest. Candidate matches are verified
against the full digest, and the longest matching rule takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from curbline.operators.reshape import with_columns_computed_once
from curbline.operators.skew import lookup
from curbline.sources.local import collect_small
from curbline.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path continues to the next ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    ``rules`` has the ``RULE_COLUMNS`` schema and can be any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Precedence goes to the longest rule,
    then the longest host, then ``block`` over ``allow``. If no rule matches, ``rule`` is null and
    the verdict is ``default``. A null rule path is treated as empty, and rules with a null host or
    verdict are ignored. Duplicate rows are preserved. ``prefix_bytes`` sets the size of the join
    key and does not affect the result.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has 1 to 7 bytes")
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    ).drop("rule", "verdict")

    rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    expressions = _expand_lookup_expressions(parsed_pages.select("host", "path"), rules)
    candidates = lookup(
        _with_hash_prefix(expressions, col("expression"), prefix_bytes).drop(
            "expression"
        ),
        _group_rules_by_hash_prefix(rules, prefix_bytes),
        ["prefix"],
        "inner",
    )
    matches = candidates.select(
        "host", "path", "digest", explode("rules").alias("fit")
    ).where(col("fit.digest") == col("digest"))
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    best_matches = best_matches.select("host", "path", "fit.rule", "fit.verdict")

    keyed_pages = parsed_pages.select("host", "path", struct("*").alias("row"))
    return lookup(keyed_pages, best_matches, ["host", "path"]).select(
        "row.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def _expand_lookup_expressions(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per host suffix and path prefix pair that has the same shape as a rule.

    A shape is a (host label count, path length) pair. Even large rule sets have few distinct ones.
    """
    shapes = rules.select(_n_labels(), length("path")).distinct()
    path_lengths = {}
    for n_labels, path_length in sorted(collect_small(shapes)):
        path_lengths.setdefault(n_labels, []).append(path_length)
    lengths_by_label_count = map_from_arrays(
        lit(list(path_lengths)).cast("array<int>"),
        lit(list(path_lengths.values())).cast("array<array<int>>"),
    )

    suffixes = host_paths.select(
        "*", explode(lengths_by_label_count).alias("labels", "lengths")
    )
    suffixes = suffixes.where(col("labels") <= _n_labels())
    prefixes = suffixes.select(
        "host", "path", "labels", explode("lengths").alias("length")
    )
    host_suffix = call_function(
        "substring_index", col("host"), lit("."), -col("labels")
    )
    return prefixes.where(col("length") <= length("path")).select(
        "host",
        "path",
        _lookup_expression(host_suffix, left("path", "length")).alias("expression"),
    )


def _group_rules_by_hash_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group the rules by hash prefix, as structs that sort in order of precedence."""
    rule = concat("host", "path")
    rule_struct = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
        "digest",
    )
    hashed = _with_hash_prefix(
        rules, _lookup_expression(col("host"), col("path")), prefix_bytes
    )
    return materialize(
        hashed.groupBy("prefix").agg(collect_set(rule_struct).alias("rules")), "rules"
    )


def _lookup_expression(host: Column, path: Column) -> Column:
    """Concatenate host and path with ``#``, which is unambiguous as no URL host contains it."""
    return concat(host, lit("#"), path)


def _with_hash_prefix(
    df: DataFrame, expression: Column, prefix_bytes: int
) -> DataFrame:
    hashed = with_columns_computed_once(df, digest=unhex(sha2(expression, 256)))
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("bigint")
    return hashed.withColumn("prefix", prefix)


def _n_labels() -> Column:
    return length("host") - length(replace("host", lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
