"""Detect each file's licence using sparse TF-IDF cosine similarity to templates and inheritance from folders.

A file's header consists of all its sentences that contain a licence keyword. If these match no template (for example,
when mixed with code), only the lines with a keyword are tried. Licence files, such as ``LICENSE`` or ``COPYING``, are
first matched on their full text. Terms are unigrams and bigrams, with IDF computed across licences. Texts that differ
only in copyright holder are deduplicated, then scored by joining their terms with the template terms.

A file without a recognised header inherits from the nearest enclosing folder that has a licence file.
This is resolved by an equi-join between each distinct folder's ancestors and the licensed folders.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    exists,
    expr,
    greatest,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from twinsite.llm.license_templates import TEMPLATES
from twinsite.operators.skew import salted_join, get_shuffle_partitions
from twinsite.workspace import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*|\.lesser|\.lib)?(\.[0-9])?(\.(txt|md|rst))?$"
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "distribut",
    "warrant",
    "permission",
    "liable",
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n"
# The copyright holder is irrelevant to the licence, and rare names would dominate the TF-IDF weights.
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright\s*(\(c\)|©|[0-9]{4})[^\n.]{0,120}?(?=[\n.]|$|all rights|licen)"
)
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[1-9])?"
_STOP_WORD_PATTERN = "this|that|is|are|a|an|the|of|under|terms|work|file|code|project|licensed|released|distributed|available|v"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return the ``license`` of each row (``doc_id``, ``path``, ``text``), with its ``origin`` and ``similarity``.

    The origin is ``header``, ``license_file``, ``inherited`` or ``none``, and ``license_path`` is the file that
    declares the licence. If there is no licence, ``license``, ``similarity`` and ``license_path`` are null. A licence
    file that is empty or matches no template propagates ``NOASSERTION``, since an ancestor's licence does not cover
    that folder. Ties between templates go to the smallest identifier. If a folder has several licence files, the
    best match is used, with ties going to the smallest path.

    Paths are compared by their non-empty segments. A file with a null path inherits nothing, and a null text has
    no header. Duplicate rows are preserved, and other columns are ignored.
    """
    file_notices = materialize(_extract_notices(files), "license-notices")
    candidates = file_notices.selectExpr(
        "notice", "posexplode(wordings) AS (version, text)"
    )
    distinct_candidates = materialize(
        candidates.dropDuplicates(["notice", "version"]), "license-notices"
    )
    matches = materialize(
        _find_best_matches(distinct_candidates, templates, min_similarity),
        "license-matches",
    )

    # Most files have no notice, so they can skip the join.
    file_metadata = file_notices.drop("wordings")
    joined = salted_join(
        file_metadata.filter("notice IS NOT NULL"), matches, ["notice"], "left"
    )
    classified = joined.unionByName(
        file_metadata.filter("notice IS NULL"), allowMissingColumns=True
    ).withColumn(
        "license", coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    )

    columns = ["doc_id", "path", "license", "similarity"]
    declared = classified.filter("license IS NOT NULL")
    folder_licenses = materialize(
        _resolve_folder_licenses(file_notices, declared.filter("is_license_file")),
        "folder-licenses",
    )
    inherited = salted_join(
        classified.filter("license IS NULL").drop("license", "similarity"),
        folder_licenses,
        ["folder"],
        "left",
    )
    declared_origin = "if(is_license_file, 'license_file', 'header') AS origin"
    return declared.selectExpr(*columns, declared_origin, "path AS license_path").union(
        inherited.selectExpr(
            *columns,
            "if(license IS NULL, 'none', 'inherited') AS origin",
            "license_path",
        )
    )


def _extract_notices(files: DataFrame) -> DataFrame:
    """Extract each file's ``folder``, ordered candidate texts (``wordings``) and their hash or null (``notice``)."""

    def has_license_keyword(lowered: Column) -> Column:
        return exists(
            lit(list(_LICENSE_KEYWORDS)), lambda keyword: contains(lowered, keyword)
        )

    segments = array_remove(split("path", "/"), "")
    parsed_files = files.select(
        "doc_id",
        "path",
        "text",
        lower("text").alias("lowered"),
        array_join(
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))), "/"
        ).alias("folder"),
        try_element_at(segments, lit(-1))
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("is_license_file"),
    )
    headers = (
        when(
            has_license_keyword(col("lowered")),
            array_join(
                F.filter(split("lowered", delimiter), has_license_keyword), "\n"
            ),
        )
        for delimiter in (_SENTENCE_END_PATTERN, rf"{_SENTENCE_END_PATTERN}|\n")
    )
    # Long licences have no full-text template, but their first paragraph contains the licence name.
    full_text = when(col("is_license_file"), col("lowered"))
    title = regexp_extract(full_text, r"(?s)^\s*(.*?)(?:\n\s*\n|$)", 1)
    candidates = array_distinct(
        transform(
            array_compact(array(full_text, *headers, title)), _strip_copyright_holders
        )
    )
    notices = parsed_files.select(
        "doc_id", "path", "folder", "is_license_file", candidates.alias("wordings")
    )
    return notices.withColumn(
        "notice", when(size("wordings") > 0, unhex(md5(array_join("wordings", "\0"))))
    )


def _strip_copyright_holders(lowered: Column) -> Column:
    return regexp_replace(lowered, _COPYRIGHT_HOLDER_PATTERN, " ")


def _term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` of each ``text``, with its log-scaled term frequency (``tf``)."""
    normalised_text = replace("text", lit("licence"), lit("license"))
    filtered_text = regexp_replace(
        normalised_text,
        rf"\.0\b|(?<!\p{{L}})(?:{_STOP_WORD_PATTERN})(?!\p{{L}})|(?<=gpl)v",
        " ",
    )
    words = texts.select(
        *keys, regexp_extract_all(filtered_text, lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, following) -> word || ' ' || following)"
    terms = words.selectExpr(
        *keys, f"explode(concat(words, array_compact({bigrams}))) AS term"
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], license_count: int
) -> DataFrame:
    """Return one row per ``term`` of each ``template``, with its ``idf`` and L2-normalised TF-IDF ``weight``."""
    entries = array(
        *(
            struct(lit(name).alias("license"), lit(text).alias("text"))
            for name, text in templates
        )
    )
    typed_entries = entries.cast("array<struct<license: string, text: string>>")
    indexed = spark.range(0, 1, 1, 1).select(
        posexplode(typed_entries).alias("template", "entry")
    )
    texts = indexed.select(
        "template",
        "entry.license",
        _strip_copyright_holders(lower("entry.text")).alias("text"),
    )
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    return (
        _term_weights(texts.coalesce(1), ["template", "license"])
        .withColumn("idf", 1 + log((1 + license_count) / (1 + doc_freq)))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn("weight", col("weight") / l2_norm)
    )


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its cosine ``similarity`` for the first matching candidate of each ``notice``."""
    spark = notices.sparkSession
    license_count = len({name for name, _ in templates})
    # Both broadcasts are bounded, because the postings depend only on the templates and not on the input data.
    postings = materialize(
        _build_template_index(spark, templates, license_count), "license-templates"
    )
    term_idf = postings.select("term", "idf").distinct()

    # Notices are small but expensive to score, so repartition explicitly rather than let size determine parallelism.
    terms = _term_weights(
        notices.repartition(get_shuffle_partitions(spark), "notice"),
        ["notice", "version"],
    )
    # Out-of-vocabulary terms get the maximum IDF. They match nothing but still add to the notice's L2 norm.
    weight = col("tf") * coalesce("idf", lit(1 + math.log(1 + license_count)))
    weighted_terms = terms.join(broadcast(term_idf), "term", "left").withColumn(
        "own", weight
    )
    normalised_weight = col("own") / sqrt(
        F.sum(col("own") ** 2).over(Window.partitionBy("notice", "version"))
    )
    similarities = (
        weighted_terms.select(
            "notice", "version", "term", normalised_weight.alias("own")
        )
        .join(broadcast(postings), "term")
        .groupBy("notice", "version", "template", "license")
        # Round so that ties do not depend on floating-point summation order.
        .agg(F.round(F.sum(col("own") * col("weight")), 6).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    best_match = F.min(
        struct("version", -col("similarity"), "license", "similarity")
    ).alias("best")
    return (
        similarities.groupBy("notice")
        .agg(best_match)
        .select("notice", "best.license", "best.similarity")
    )


def _resolve_folder_licenses(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Return the licence, similarity and path of the nearest licence file at or above each ``folder`` that has one."""
    candidate = struct(
        -coalesce("similarity", lit(0)),
        col("path").alias("license_path"),
        "license",
        "similarity",
    )
    licensed_folders = license_files.groupBy(col("folder").alias("ancestor")).agg(
        F.min(candidate).alias("choice")
    )
    folders = materialize(files.select("folder").dropna().distinct(), "folders")
    ancestors = folders.selectExpr(
        "folder", "explode(sequence(0, size(split(folder, '/')))) AS depth"
    ).withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
    licensed_ancestors = salted_join(ancestors, licensed_folders, ["ancestor"])
    nearest = licensed_ancestors.groupBy("folder").agg(
        max_by("choice", "depth").alias("choice")
    )
    return nearest.select(
        "folder", "choice.license", "choice.similarity", "choice.license_path"
    )
