"""Line deduplication with a fixed-depth log-template tree, based on Drain (He et al., 2017).

Each line is routed to a leaf by its token count and leading tokens. Drain merges a leaf's lines
sequentially; here, a token is fixed if it occurs frequently at the same position within the leaf,
and variable otherwise. Templates are therefore independent of line order, and no leaf has to be
collected into a single task. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    substring_index,
    trim,
    when,
    xxhash64,
)

from starledger.llm.common.edits import TEXT_KEY, with_text_version, join_edits
from starledger.llm.common.frames import evaluate_once, bloom_filter_by_key
from starledger.operators.joins import balanced_join
from starledger.workspace import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_TOKEN_WITHOUT_DIGIT = "(?<![^ ])[^ 0-9]++(?![^ ])"


@dataclass(frozen=True)
class TemplateRules:
    """Template mining thresholds.

    A template has a prefix of `depth` tokens, at least `min_fixed_share` of its remaining unmasked tokens
    are fixed, and it occurs in at least `min_docs` documents.
    """

    depth: int = 3
    min_fixed_share: float = 0.5
    min_docs: int = 5


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return the `leaf` key and whitespace-normalised text (`wording`) of each non-blank line.

    Tokens containing digits are masked with a wildcard, unless every token in the line contains one.
    """
    normalised_text = expr(r"replace(replace(text, '\t', ' '), '\r', ' ')")
    lines = with_text_version(docs).select(
        *TEXT_KEY, posexplode(split(normalised_text, "\n")).alias("line_number", "line")
    )
    line = col("line")
    normalised_line = trim(
        when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(line)
    )
    has_mixed_tokens = line.rlike("[0-9]") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    masked_line = when(
        has_mixed_tokens, regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    space_count = expr(
        "octet_length(wording) - octet_length(replace(wording, ' ', ''))"
    )
    return (
        lines.filter("trim(line) != ''")
        .withColumn("line", normalised_line)
        .select(*TEXT_KEY, "line_number", masked_line.alias("wording"))
        .withColumn(
            "leaf",
            evaluate_once(
                xxhash64(space_count, substring_index("wording", " ", depth))
            ),
        )
    )


def _filter_candidate_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Keep only lines that could match a recurring template, to avoid shuffling the rest."""
    lines = _parse_lines(docs, rules.depth)
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= rules.min_docs)
    )
    return bloom_filter_by_key(lines, materialize(frequent_leaves), "leaf").selectExpr(
        *TEXT_KEY, "line_number", "leaf", "xxhash64(wording) AS form", "wording"
    )


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the `template` for each distinct line hash (`form`) that has one.

    A line's baseline is the support reached by the required fraction of its tokens. Tokens with less than
    half that support are variable, so a frequent value does not split an even more frequent template.
    """
    num_unmasked_tokens = expr(
        f"size(array_remove(slice(split(wording, ' '), {rules.depth + 1}, length(wording)), '{WILDCARD}'))"
    )
    min_fixed_tokens = ceil(num_unmasked_tokens * rules.min_fixed_share).cast("int")
    line_counts = lines.groupBy("leaf", "form", "wording").agg(
        count("*").alias("lines")
    )
    distinct_lines = materialize(line_counts.withColumn("needed", min_fixed_tokens))
    fields = (
        distinct_lines.selectExpr(
            "leaf", "form", "lines", "posexplode(split(wording, ' ')) AS (place, token)"
        )
        .filter((col("place") >= rules.depth) & (col("token") != WILDCARD))
        .selectExpr("form", "lines", "place", "xxhash64(leaf, place, token) AS field")
    )
    frequent_fields = (
        fields.groupBy("field")
        .agg(F.sum("lines").alias("support"))
        .filter(col("support") >= rules.min_docs)
    )
    token_supports = (
        balanced_join(fields.drop("lines"), frequent_fields, ["field"])
        .groupBy("form")
        .agg(
            expr("sort_array(collect_list(struct(support, place)), false) AS supports")
        )
    )
    fixed_positions_sql = "filter(supports, word -> 2 * word.support >= get(supports, needed - 1).support).place"
    variable_positions_sql = f"array_except(sequence(0, size(tokens) - 1), concat(sequence(0, {rules.depth - 1}), {fixed_positions_sql}))"
    template_tokens_sql = f"""sort_array(concat(
        transform(variable, place -> struct(place, '{WILDCARD}' AS token)),
        transform(array_except(sequence(0, size(tokens) - 1), variable), place -> struct(place, tokens[place] AS token))
    ))"""
    return (
        balanced_join(distinct_lines, token_supports, ["form"], "left")
        .selectExpr(
            "form",
            "needed",
            "split(wording, ' ') AS tokens",
            "coalesce(supports, array()) AS supports",
        )
        .filter("size(supports) >= needed")
        .selectExpr("form", "tokens", f"{variable_positions_sql} AS variable")
        .selectExpr("form", f"array_join({template_tokens_sql}.token, ' ') AS template")
    )


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return lines with a recurring `template`, plus its document count (`n_docs`) and lowest id (`first_doc`)."""
    lines = materialize(_filter_candidate_lines(docs, rules))
    templates = materialize(
        _extract_templates(lines, rules).withColumn("template_id", xxhash64("template"))
    )
    matched_lines = balanced_join(
        lines.select("form", *TEXT_KEY, "line_number"), templates, ["form"]
    )
    template_stats = matched_lines.groupBy("template_id").agg(
        count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc")
    )
    recurring_lines = balanced_join(
        matched_lines,
        template_stats.filter(col("n_docs") >= rules.min_docs),
        ["template_id"],
    )
    return recurring_lines.select(
        *TEXT_KEY, "line_number", "template", "n_docs", "first_doc"
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), *, keep_first: bool = False
) -> DataFrame:
    """Drop lines from each `text` whose template occurs in at least `rules.min_docs` distinct `doc_id` values.

    Lines are split on line feeds. Tokens are case-sensitive and split on spaces, tabs and carriage returns.
    With `keep_first`, a template's first document keeps its lines, retaining one copy of heavily duplicated text.
    Every row is returned, with the remaining lines unchanged in `text`. Adds `dropped_lines` (0-based line
    numbers), `n_lines` and `n_dropped`, replacing any existing columns with those names.

    Blank lines are always kept. Null text stays null and has no lines; an empty string has one. Rows with a
    null id are unchanged. Rows with the same id count as one document, and duplicate rows get the same result.
    Long texts and lines are never truncated. Empty input produces an empty result.
    """
    lines_to_drop = find_recurring_lines(docs, rules)
    if keep_first:
        lines_to_drop = lines_to_drop.filter("doc_id != first_doc")
    edits = lines_to_drop.groupBy(*TEXT_KEY).agg(
        sort_array(collect_set("line_number")).alias("dropped_lines")
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), number -> lines[number])"
    cleaned_text_sql = rf"transform(array(split(text, '\n')), lines -> array_join({remaining_lines_sql}, '\n'))[0]"
    return (
        join_edits(docs, edits)
        .withColumn("dropped_lines", expr("coalesce(dropped_lines, array())"))
        .withColumn("n_lines", expr(r"coalesce(array_size(split(text, '\n')), 0)"))
        .withColumn("n_dropped", size("dropped_lines"))
        .withColumn(
            "text", evaluate_once(expr(f"if(n_dropped = 0, text, {cleaned_text_sql})"))
        )
    )
