"""Detect the license of every file in a set of repositories, using only DataFrame functions.

A *notice* is a license file or one of its paragraphs. In other files, it is any comment block,
line, paragraph, or run of lines that uses the template vocabulary. Each distinct notice is scored
against the templates by TF-IDF cosine similarity, computed as a join on shared terms. Notices are
pruned only if their score is guaranteed to be below the threshold. A file with no notice of its
own inherits the license of the nearest ancestor directory that contains a license file.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hiremill.llm.corpus import let, index_range, text_or_empty
from hiremill.llm.license_templates import ALL_RIGHTS_RESERVED
from hiremill.operators.joins import lookup
from hiremill.scratch import keeps_only_result, materialize

UNRECOGNISED = "NOASSERTION"
MIN_COSINE_SIMILARITY = 0.5

_COSINE_DIGITS = 6

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*?)??(\.(txt|md|rst|lesser|lib))?$"
)
_SOURCE_FILE_PATTERN = r"(?i)\.(?!(txt|md|rst|lesser|lib)$)[a-z]+$"
_COMMENT_BLOCK_OR_LINE_PATTERN = r"(?md)(?:^[ \t]*(?:#|//|/\*|\*|--|;).*\n?)++|.+"
_BLANK_LINE_PATTERN = r"\n\s*\n"
_TOKEN_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"

# Safe as a separator because it cannot occur in lowercased text.
_SEPARATOR_TOKEN = "X"

# Copyright holders vary between notices, and the other phrases are not specific to any license.
_COPYRIGHT_HOLDER_PATTERN = r"(?md)copyright\W+(?:c\W+)?\d{4}.*?(?=all rights|licen|$)"
_FILLER_PATTERN = r"\b(?:spdx|identifier|(?:this )?(?:work|file|code|project) is)\b"
_LICENSE_GRANT_PATTERN = (
    r"\b(?:licen[cs]ed?|released|distributed|available)(?= under\b)|\blicen[cs]ed?\b"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame, least_cosine: float = MIN_COSINE_SIMILARITY
) -> DataFrame:
    """Return the key columns and detected ``license`` of each row in ``files``.

    ``basis`` is ``own`` if the file declares the license, or ``inherited`` if it comes from the
    directory ``inherited_from`` (an empty string for the root). ``cosine`` is the score of the best
    notice. All four columns are null if no license is found. Multiple licenses are joined with AND.
    "All rights reserved" is reported only if no other license is declared or inherited. A license
    file that matches no template is ``NOASSERTION``, which is also inherited. Ties between templates
    go to the identifier that sorts first. A notice adds no license if it is only a fragment of a
    template that the file matches with a higher score.

    ``files`` has the columns ``doc_id``, ``repo``, ``path`` and ``text``; others are ignored. A null
    text has no notices, a null path is placed at the root, and files with a null repository inherit
    nothing. Returns one row per input row. ``templates`` has the columns ``license`` and ``text``;
    see ``license_templates.build_default_templates``.
    """
    postings, unknown_idf = _build_inverted_index(templates)
    parsed_files = materialize(
        _with_notices(
            files, _build_cosine_prefilter(postings, unknown_idf, least_cosine)
        )
    )
    notices = parsed_files.select("file", explode("notices").alias("text"))
    notices = notices.withColumn("notice", xxhash64("text"))
    matches = _match_best_templates(
        notices.select("notice", "text").distinct(), postings, unknown_idf, least_cosine
    )
    file_matches = (
        lookup(notices.drop("text"), matches, "notice", how="inner")
        .groupBy("file", "license", "template", "piece_of")
        .agg(F.max("cosine").alias("cosine"))
        .groupBy("file")
        .agg(
            expr("collect_list(struct(license, template, piece_of, cosine)) AS all"),
            expr("max(struct(cosine, license)) AS best"),
        )
        .withColumn("all", _resolve_notice_licenses(col("all")))
    )
    declared_licenses = when(
        col("is_license_file"), array(coalesce("best.license", lit(UNRECOGNISED)))
    ).otherwise(col("all"))
    scanned = materialize(
        parsed_files.join(file_matches, "file", "left").select(
            *("doc_id", "repo", "path", "directory", "is_license_file", "best.cosine"),
            declared_licenses.alias("licenses"),
        )
    )
    with_ancestors = lookup(
        scanned,
        _resolve_license_inheritance(scanned),
        "repo",
        "directory",
        counts="files",
    )
    has_own_license = col("is_license_file") | (
        size(array_remove("licenses", ALL_RIGHTS_RESERVED)) > 0
    )
    finding = when(
        has_own_license | isnull("above"), _build_finding("own", "", lit(None))
    ).otherwise(_build_finding("inherited", "above.", col("above.ancestor")))
    finding = when(isnotnull("licenses") | isnotnull("above"), finding)
    return with_ancestors.withColumn("found", finding).select(
        "doc_id", "repo", "path", "found.*"
    )


def _build_finding(basis: str, prefix: str, directory: Column) -> Column:
    spdx_expr = array_join(
        sort_array(array_remove(f"{prefix}licenses", ALL_RIGHTS_RESERVED)), " AND "
    )
    return struct(
        when(spdx_expr == "", ALL_RIGHTS_RESERVED)
        .otherwise(spdx_expr)
        .alias("license"),
        lit(basis).alias("basis"),
        directory.cast("string").alias("inherited_from"),
        col(f"{prefix}cosine").alias("cosine"),
    )


def _resolve_notice_licenses(matches: Column) -> Column:
    """Return the distinct matched licenses, ignoring fragments of a higher-scoring template.

    A single header line can resemble a related license that the full header rules out.
    """

    def is_standalone(match: Column) -> Column:
        better_matches = F.filter(
            matches, lambda other: other["cosine"] > match["cosine"]
        )
        return ~arrays_overlap(match["piece_of"], better_matches["template"])

    return array_distinct(F.filter(matches, is_standalone)["license"])


def _build_cosine_prefilter(
    postings: DataFrame, unknown_idf: float, least_cosine: float
) -> Callable[[Column], Column]:
    """Build a predicate that accepts every normalized passage that could reach ``least_cosine``.

    By the Cauchy-Schwarz inequality, the cosine cannot exceed the fraction of a passage's vector
    norm that lies in template terms. This estimate can only overstate that fraction: known words
    form bigrams as if no unknown word separated them, and each unknown word counts once, plus one
    bigram unless it ends the text.
    """
    # Spark map lookups are linear scans, so put the short, common words first.
    idf_by_term = dict(
        sorted(postings.select("term", "idf").collect(), key=lambda row: len(row.term))
    )
    idf_map = from_json(lit(json.dumps(idf_by_term)), "MAP<STRING, DOUBLE>")
    min_cosine_sq = max(least_cosine - 10**-_COSINE_DIGITS, 0) ** 2
    unigrams = [term for term in idf_by_term if " " not in term]
    bigrams = [term for term in idf_by_term if " " in term]

    def squared_norm(terms: Column) -> Column:
        def add_squared_weight(acc: Column, term: Column) -> Column:
            count = size(terms) - size(array_remove(terms, term))
            return acc + F.pow((1 + log(count)) * idf_map[term], 2)

        return aggregate(array_distinct(terms), lit(0.0), add_squared_weight)

    def meets_norm_bound(tokens: Column, known_tokens: Column) -> Column:
        terms = concat(
            known_tokens,
            F.filter(_bigrams(known_tokens), lambda bigram: bigram.isin(bigrams)),
        )
        num_unknown_terms = 2 * size(array_except(tokens, known_tokens)) - 1
        unknown_penalty = num_unknown_terms * (min_cosine_sq * unknown_idf**2)
        return let(terms, squared_norm) * (1 - min_cosine_sq) >= unknown_penalty

    def is_candidate(tokens: Column) -> Column:
        known_tokens = F.filter(tokens, lambda token: token.isin(unigrams))
        return let(known_tokens, lambda known: meets_norm_bound(tokens, known))

    return lambda passage: let(_tokenize(passage), is_candidate)


def _with_notices(files: DataFrame, may_match: Callable[[Column], Column]) -> DataFrame:
    def mask_non_candidates(passages: Column) -> Column:
        return transform(passages, lambda passage: when(may_match(passage), passage))

    def add_line_runs(candidates: Column) -> Column:
        """Return the candidate lines and paragraphs, plus each run of consecutive candidate lines."""
        runs = split(
            array_join(candidates[0], "\n", _SEPARATOR_TOKEN),
            f"\n?{_SEPARATOR_TOKEN}\n?",
        )
        passages = array_distinct(concat(flatten(candidates), runs))
        return F.filter(passages, lambda passage: passage.rlike(_TOKEN_PATTERN))

    def split_lines_and_paragraphs(normalized: Column) -> Column:
        lines = regexp_extract_all(normalized, lit(_COMMENT_BLOCK_OR_LINE_PATTERN), 0)
        multiline_paragraphs = F.filter(
            split(normalized, _BLANK_LINE_PATTERN), lambda p: p.contains("\n")
        )
        return array(lines, multiline_paragraphs)

    text = col("lower")
    path = coalesce("path", lit(""))
    paragraphs = split(replace(text, lit("all rights reserved")), _BLANK_LINE_PATTERN)
    license_passages = transform(
        array_prepend(paragraphs, text), _normalize_license_text
    )
    passages = when(col("is_license_file"), array(array(), license_passages)).otherwise(
        let(_normalize_license_text(text), split_lines_and_paragraphs)
    )
    return files.select(
        *("doc_id", "repo", "path"),
        regexp_replace(path, r"^(\.?/)+|/*[^/]*$|/(?=/)", "").alias("directory"),
        (path.rlike(_LICENSE_FILE_PATTERN) & ~path.rlike(_SOURCE_FILE_PATTERN)).alias(
            "is_license_file"
        ),
        lower(text_or_empty()).alias("lower"),
    ).select(
        *("doc_id", "repo", "path", "directory", "is_license_file"),
        xxhash64("doc_id", "repo", "path", "is_license_file", text).alias("file"),
        let(transform(passages, mask_non_candidates), add_line_runs).alias("notices"),
    )


def _normalize_license_text(lower_text: Column) -> Column:
    stripped = regexp_replace(
        lower_text, f"{_COPYRIGHT_HOLDER_PATTERN}|{_FILLER_PATTERN}", ""
    )
    return regexp_replace(stripped, _LICENSE_GRANT_PATTERN, "license")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, size(tokens))
    return transform(
        next_tokens, lambda next_token, i: concat(tokens[i], lit(" "), next_token)
    )


def _compute_term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each unigram and bigram ``term``."""
    terms = let(_tokenize(col("text")), lambda tokens: concat(tokens, _bigrams(tokens)))
    return (
        texts.select(*key_cols, explode(terms).alias("term"))
        .groupBy(*key_cols, "term")
        .agg((1 + log(F.count("*"))).alias("tf"))
    )


def _build_inverted_index(templates: DataFrame) -> tuple[DataFrame, float]:
    """Return the ``idf`` and ``postings`` of each template ``term``, and the IDF for unknown terms.

    Terms used by fewer licenses have a higher weight; out-of-vocabulary terms have the highest.
    """
    normalized = _normalize_license_text(lower("text")).alias("text")
    templates = templates.select("license", normalized).dropna().distinct()
    templates = materialize(templates.withColumn("template", xxhash64("text")))
    num_licenses = templates.select("license").distinct().count()
    term_freqs = _compute_term_frequencies(templates, "license", "template")
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    norm = expr("sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY license, template))")
    postings = materialize(
        term_freqs.withColumn("idf", log((num_licenses + 2) / (doc_freq + 1)))
        .withColumn("unit", expr("tf * idf") / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("license", "template", "unit")).alias("postings"))
    )
    return postings, math.log(num_licenses + 2)


@keeps_only_result
def _match_best_templates(
    notices: DataFrame, postings: DataFrame, unknown_idf: float, least_cosine: float
) -> DataFrame:
    """Return the best ``template``, its ``license`` and the ``cosine`` score for each ``notice``.

    Notices scoring below ``least_cosine`` are dropped. ``piece_of`` lists the templates that
    contain all of the notice's terms.
    """
    terms = lookup(
        materialize(_compute_term_frequencies(notices, "notice")), postings, "term"
    )
    terms = terms.withColumn("weight", col("tf") * coalesce("idf", lit(unknown_idf)))
    norms = terms.groupBy("notice").agg(
        expr("sqrt(sum(weight * weight)) AS length"), expr("count(*) AS terms")
    )
    distance = -F.round(col("product") / col("length"), _COSINE_DIGITS)
    return (
        terms.select("notice", "weight", inline("postings"))
        .groupBy("notice", "license", "template")
        .agg(expr("sum(weight * unit) AS product"), expr("count(*) AS shared"))
        .join(norms, "notice")
        .groupBy("notice")
        .agg(
            F.min(struct(distance.alias("distance"), "license", "template")).alias(
                "best"
            ),
            expr(
                "sort_array(collect_set(if(shared = terms, template, NULL))) AS piece_of"
            ),
        )
        .selectExpr("notice", "best.*", "-best.distance AS cosine", "piece_of")
        .filter(col("cosine") >= least_cosine)
    )


@keeps_only_result
def _resolve_license_inheritance(scanned: DataFrame) -> DataFrame:
    """Count each directory's ``files`` and find its nearest licensed ancestor or self (``above``)."""
    licensed_dirs = (
        scanned.filter("is_license_file")
        .groupBy("repo", col("directory").alias("ancestor"))
        .agg(
            expr("collect_set(licenses[0]) AS licenses"),
            F.max("cosine").alias("cosine"),
        )
    )
    ancestors = materialize(
        scanned.groupBy("repo", "directory")
        .agg(F.count("*").alias("files"))
        .withColumn("steps", array_remove(split("directory", "/"), ""))
        .withColumn("depth", explode(index_range(size("steps") + 1)))
        .withColumn("ancestor", array_join(F.slice("steps", 1, col("depth")), "/"))
        .drop("steps")
    )
    return (
        lookup(ancestors, materialize(licensed_dirs), "repo", "ancestor", how="inner")
        .groupBy("repo", "directory", "files")
        .agg(F.max(struct("depth", "ancestor", "licenses", "cosine")).alias("above"))
    )
