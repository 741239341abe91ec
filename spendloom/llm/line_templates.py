"""Template-based removal of boilerplate lines, using only DataFrame operations.

Lines are grouped into a fixed-depth tree by token count and then by leading tokens, as in He et al.,
"Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017). Tokens containing a digit are masked as wildcards
up front. Drain then generalises a leaf's templates line by line. To be order-independent, this implementation instead
counts how many of the leaf's lines have each token in each position, and replaces low-support tokens with wildcards.
Rare templates are then merged into a frequent template in the same leaf if they are similar enough.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.once import with_pushdown_barrier
from spendloom.llm.frames import digest, temp_column_name, stored
from spendloom.operators.joins import lookup

WILDCARD = "<*>"


@dataclass(frozen=True)
class LineTemplates:
    """The recurring templates in a corpus and the lines that match them.

    ``templates`` lists each ``template`` with its ``n_docs``. ``matches`` has one row per matching line of each text.
    """

    docs: DataFrame
    text_col: str
    templates: DataFrame
    matches: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        min_docs: int = 5,
        depth: int = 2,
        min_percent: int = 70,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Find the templates that occur in at least ``min_docs`` distinct texts; duplicate texts count once.

        Texts are split on line feeds and lines on ASCII whitespace. The first ``depth`` tokens route a line to its
        leaf. A line's support level is the support reached by ``min_percent`` of its tokens. If it is at least
        ``min_docs``, the template keeps tokens whose support reaches both ``min_docs`` and half that level. A rare
        template is merged into a frequent one that matches ``min_percent`` of its tokens. Blank lines and all-wildcard
        lines, such as rows of numbers, have no template.
        """
        if min_docs < 2 or depth < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "min_docs must be at least 2, depth at least 1, and min_percent from 1 to 100"
            )
        lines = _lines_in_frequent_leaves(
            docs.select(id_col, text_col).toDF("doc_id", "text"), depth, min_docs
        )
        generalised = stored(
            _merge_rare_templates(
                stored(_infer_templates(lines, min_docs, min_percent)),
                min_docs,
                min_percent,
            )
        )
        matches = lookup(
            lines.drop("wording"), generalised.drop("template"), ["leaf", "variant"]
        )
        matches = stored(matches.dropna(subset="template_id").drop("variant"))
        recurring = (
            matches.groupBy("leaf", "template_id", "doc")
            .agg(F.min("doc_id").alias("doc_id"))
            .groupBy("leaf", "template_id")
            .agg(
                F.count("*").alias("n_docs"),
                F.expr("min_by(doc, (doc_id IS NULL, doc_id, doc))").alias("first_doc"),
            )
            .filter(F.col("n_docs") >= min_docs)
        )
        templates = (
            generalised.drop("variant")
            .distinct()
            .join(recurring, ["leaf", "template_id"])
        )
        matches = lookup(matches, recurring, ["leaf", "template_id"]).dropna(
            subset="n_docs"
        )
        return cls(
            docs,
            text_col,
            templates.select("template", "n_docs"),
            matches.select("doc", "number", "first_doc"),
        )

    def drop_lines(self, keep_first: bool = False) -> DataFrame:
        """Remove lines that match a recurring template, and add ``n_lines`` (the original count) and ``n_dropped``.

        With ``keep_first``, a template's lines are kept in the matching text with the lowest id. All rows are returned,
        and identical texts get identical results. A null text stays null and has no lines; a text with every line
        removed becomes empty. An empty text counts as one blank line, and there is no limit on line length. Existing
        columns with these two names are overwritten.
        """
        key_col = temp_column_name()
        dropped_col = temp_column_name()
        lines_col = temp_column_name()
        matches = (
            self.matches.filter("doc != first_doc") if keep_first else self.matches
        )
        dropped_by_doc = matches.groupBy(F.col("doc").alias(key_col)).agg(
            F.collect_set("number").alias(dropped_col)
        )
        docs = lookup(
            self.docs.withColumn(key_col, digest(F.col(self.text_col))),
            dropped_by_doc,
            [key_col],
        )
        docs = docs.withColumn(
            lines_col, with_pushdown_barrier(F.split(self.text_col, "\n"))
        )
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines_col) - 1), dropped_col
        )
        cleaned_text = F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines_col, index)), "\n"
        )
        output_columns = {
            self.text_col: F.coalesce(cleaned_text, self.text_col),
            "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("bigint"),
            "n_dropped": F.zeroifnull(F.array_size(dropped_col)).cast("bigint"),
        }
        return docs.withColumns(output_columns).drop(key_col, dropped_col, lines_col)


def _normalise_whitespace(line: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Most lines are already normalised and skip the regex."""
    needs_normalising = reduce(
        operator.or_, map(line.contains, ["  ", *"\t\x0b\x0c\r"])
    )
    return F.trim(
        F.when(needs_normalising, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _mask_numeric_tokens(line: Column) -> Column:
    """Replace each token that contains a digit with a wildcard."""
    return F.when(
        line.rlike(r"\d"), F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)
    ).otherwise(line)


def _lines_in_frequent_leaves(docs: DataFrame, depth: int, min_docs: int) -> DataFrame:
    """Return lines whose leaf has at least ``min_docs`` lines. Leaves are counted before any text is shuffled."""
    token_count = (
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1
    )
    leading_tokens = _mask_numeric_tokens(F.substring_index("line", " ", depth))
    lines = (
        docs.select(
            "doc_id",
            digest(F.col("text")).alias("doc"),
            F.split("text", "\n").alias("lines"),
        )
        .select("doc_id", "doc", F.posexplode("lines").alias("number", "line"))
        .withColumn("line", with_pushdown_barrier(_normalise_whitespace(F.col("line"))))
        .filter("line != ''")
        .withColumn(
            "leaf", with_pushdown_barrier(F.xxhash64(token_count, leading_tokens))
        )
    )
    frequent_leaves = lines.groupBy("leaf").count().filter(F.col("count") >= min_docs)
    matched = (
        lookup(lines, frequent_leaves, ["leaf"])
        .dropna(subset="count")
        .withColumn("wording", _mask_numeric_tokens(F.col("line")))
    )
    return stored(
        matched.select(
            "doc_id",
            "doc",
            "number",
            "leaf",
            F.xxhash64("wording").alias("variant"),
            "wording",
        )
    )


def _cells(df: DataFrame, text_col: str, *extra_cols: str) -> DataFrame:
    """Explode the text into one row per ``token``, with ``cell`` as the hash of its leaf, position and value."""
    tokens = df.select(
        "leaf", *extra_cols, F.posexplode(F.split(text_col, " ")).alias("pos", "token")
    )
    return tokens.withColumn("cell", F.xxhash64("leaf", "pos", "token"))


def _infer_templates(lines: DataFrame, min_docs: int, min_percent: int) -> DataFrame:
    """Return the ``template`` of each line variant that has one, and the ``cell`` of its rarest literal token."""
    variants = stored(
        lines.groupBy("leaf", "variant", "wording").agg(
            F.count_distinct("doc").alias("texts")
        )
    )
    cells = _cells(variants, "wording", "variant", "texts").drop("token")
    frequent_cells = (
        cells.groupBy("cell")
        .agg(F.sum("texts").alias("support"))
        .filter(F.col("support") >= min_docs)
    )
    supports = (
        lookup(cells, frequent_cells, ["cell"])
        .groupBy("variant", "leaf")
        .agg(
            F.expr(
                "sort_array(collect_list((pos, zeroifnull(support) AS support))).support AS supports"
            )
        )
        .withColumn(
            "level",
            F.expr(
                f"sort_array(supports, false)[int(({min_percent}L * size(supports) - 1) DIV 100)]"
            ),
        )
        .filter("level > 0")
    )
    literal_tokens_sql = f"""transform(split(wording, ' '), (token, pos) ->
        if(2 * supports[pos] >= level AND token != '{WILDCARD}', (supports[pos] AS support, pos, token), NULL))"""
    template = F.array_join("kept.token", " ", null_replacement=WILDCARD).alias(
        "template"
    )
    return (
        variants.join(supports.hint("merge"), ["variant", "leaf"])
        .withColumn("kept", with_pushdown_barrier(F.expr(literal_tokens_sql)))
        .withColumn("rarest", F.array_min("kept"))
        .filter("rarest IS NOT NULL")
        .select(
            "leaf",
            "variant",
            "texts",
            template,
            F.xxhash64("leaf", "rarest.pos", "rarest.token").alias("cell"),
        )
    )


def _merge_rare_templates(
    templates: DataFrame, min_docs: int, min_percent: int
) -> DataFrame:
    """Merge each rare ``template`` into the most frequent one that shares its rarest token, if similar enough."""
    variants = templates.withColumn("template_id", F.xxhash64("template"))
    totals = variants.groupBy("leaf", "template_id", "template").agg(
        F.sum("texts").alias("total")
    )
    frequent = stored(totals.filter(F.col("total") >= min_docs))
    by_cell = _cells(frequent, "template", "template_id", "total").groupBy("cell")
    candidates = by_cell.agg(
        F.expr("max((total, template_id)).template_id AS rival_id")
    )

    pairs = lookup(
        lookup(variants, frequent.drop("template"), ["leaf", "template_id"]),
        candidates,
        ["cell"],
    )
    pairs = lookup(
        pairs,
        frequent.selectExpr("leaf", "template_id AS rival_id", "template AS rival"),
        ["leaf", "rival_id"],
    )
    matches = F.expr(
        f"zip_with(split(template, ' '), split(rival, ' '), (own, other) -> other IN (own, '{WILDCARD}'))"
    )
    is_similar = (
        100 * F.size(F.array_remove(matches, False)).cast("bigint") / F.size(matches)
        >= min_percent
    )
    merged = F.when(
        F.isnull("total") & F.isnotnull("rival") & is_similar, F.col("rival")
    ).otherwise(F.col("template"))
    return pairs.select("leaf", "variant", merged.alias("template")).withColumn(
        "template_id", F.xxhash64("template")
    )
