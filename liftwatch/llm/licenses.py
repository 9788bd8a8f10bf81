"""Licence detection by TF-IDF cosine similarity to templates, with inheritance from the nearest licensed directory.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    when,
    zeroifnull,
    zip_with,
)

from liftwatch.llm.license_passages import (
    declares_own_license,
    extract_passages,
    reserves_rights,
    extract_words,
)
from liftwatch.llm.license_templates import (
    TAG,
    TITLE,
    WORDING,
    build_standard_templates,
)
from liftwatch.llm.tables import materialize
from liftwatch.operators.joins import join_lookup_table
from liftwatch.sources.storage import releases_work_tables

# The SPDX value for an undetermined licence, and a custom identifier for "all rights reserved".
UNRECOGNISED = "NOASSERTION"
PROPRIETARY = "LicenseRef-Proprietary"
# Words that distinguish licence variants. A passage containing one only matches templates that also contain it.
QUALIFIERS = [
    "affero",
    "lesser",
    "nc",
    "nd",
    "noderivatives",
    "noncommercial",
    "sharealike",
    "evil",
]
# Words that a declaration may omit from a licence's name.
_OPTIONAL_WORDS = ["gnu", "international", "license", "unported", "version"]

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying\d?)([-_][^/.]*(\.\d+)?|\.(lesser|lib|apache|bsd|mit))?"


@releases_work_tables
def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, *, min_similarity: float = 0.7
) -> DataFrame:
    """Detect the licence of each file, given as ``repository``, ``path`` (``/``-separated) and ``text``.

    Each passage (see `extract_passages`) is matched to the template with the highest cosine similarity,
    if that is at least ``min_similarity``. Since licences can differ by a single word or number, the passage
    must contain the template's required words and no `QUALIFIERS` that the template lacks. An SPDX tag or a
    known title takes precedence, followed by the longest matching passage: for a licence file (``LICENSE``,
    ``COPYING``, etc.), its full text and then its title. ``templates`` requires ``license`` and ``text``, and may
    have the other columns of the default, `build_standard_templates`. Files with identical passages are matched once.

    A file that declares no licence inherits from the licence file in its nearest enclosing directory that has
    one. A licence file or a declaration that matches no template is `UNRECOGNISED`, and does not inherit,
    since an ancestor's licence may not apply to it. A file with no declared or inherited licence that
    says "all rights reserved" is `PROPRIETARY`.

    Returns all columns except ``text``, and adds or replaces ``license``, ``similarity``, ``license_path``
    (the declaring file) and ``inherited``; all four are null where no licence applies. Ties are broken by
    licence name and then path, and a directory with several licence files uses the one with the highest similarity.
    Null and empty texts declare nothing, and long texts are not truncated. Files with a null repository
    or path are excluded from inheritance. Duplicate rows are preserved, and empty input gives an empty result.
    """
    added_cols = ("license", "similarity", "license_path", "inherited")
    text = col("text")
    is_license_file = coalesce(
        col("path").rlike(rf"{_LICENSE_FILE}(\.(txt|md|rst))?$"), lit(False)
    )
    passthrough_cols = (
        col(f"`{name.replace('`', '``')}`")
        for name in files.drop("text", *added_cols).columns
    )
    annotated = files.select(
        struct(*passthrough_cols).alias("row"),
        *("repository", "path", "text"),
        regexp_replace(
            regexp_replace("path", "[^/]++$", ""), r"^(\.?/)+|(?<=/)(\.?/)+", ""
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        reserves_rights(text).alias("reserves_rights"),
        extract_passages(text, is_license_file).alias("passages"),
    )
    has_own_license = col("is_license_file") | (
        (size("passages") > 0) & declares_own_license(text)
    )
    scanned = materialize(
        annotated.withColumns(
            {"notice": md5(to_json("passages")), "is_own": has_own_license}
        ).drop("text")
    )
    notices = (
        scanned.filter(size("passages") > 0)
        .select("notice", "passages")
        .dropDuplicates(["notice"])
    )
    templates = (
        build_standard_templates(files.sparkSession) if templates is None else templates
    )
    matches = materialize(_match_notices(notices, templates, min_similarity))

    def to_result(license_id: Column) -> Column:
        return struct(license_id.alias("license"), "similarity", "path")

    declared = when(
        col("license").isNotNull() | col("is_own"),
        to_result(coalesce("license", lit(UNRECOGNISED))),
    )
    matched = join_lookup_table(
        scanned.drop("passages"), matches, ["notice"]
    ).withColumn("stated", declared)
    joined = join_lookup_table(
        matched,
        materialize(_resolve_inherited_licenses(scanned, matched)),
        ["repository", "directory"],
    )
    resolved = coalesce(
        "stated",
        "handed_down",
        when(col("reserves_rights"), to_result(lit(PROPRIETARY))),
    )
    is_inherited = when(
        resolved.isNotNull(), isnull("stated") & isnotnull("handed_down")
    )
    values = (
        resolved["license"],
        resolved["similarity"],
        resolved["path"],
        is_inherited,
    )
    return joined.select(
        "row.*", *(value.alias(name) for name, value in zip(added_cols, values))
    )


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the log-scaled term frequency of each unigram and bigram in ``words``."""
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms = texts.select(key, explode(concat("words", bigrams)).alias("term")).filter(
        "term IS NOT NULL"
    )
    return terms.groupBy(key, "term").agg((1 + log(count("*"))).alias("frequency"))


def _build_tfidf_vectors(
    term_stats: DataFrame, key: str, n_templates: int
) -> DataFrame:
    """Build L2-normalised TF-IDF vectors. IDF comes from the templates only, so other files don't affect it."""
    weight = col("frequency") * log(
        1 + (n_templates + 1) / (zeroifnull("n_holding") + 1)
    )
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return term_stats.select(
        key, "term", "n_holding", (weight / norm).alias(f"{key}_weight")
    )


def _build_template_vectors(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return one weighted row per template and term, flagged ``is_needed`` if required, and the template count."""
    defaults = {
        name: lit(value)
        for name, value in (("kind", WORDING), ("needs", ""))
        if name not in templates.columns
    }
    distinct = (
        templates.withColumns(defaults)
        .select("license", "kind", "text", "needs")
        .dropna()
        .distinct()
    )
    required_words = array_except(
        extract_words(col("needs")), lit(_OPTIONAL_WORDS)
    ).alias("needs")
    template = struct("license", "kind", required_words, md5("text").alias("digest"))
    tokenized = materialize(
        distinct.select(
            template.alias("template"), extract_words(col("text")).alias("words")
        )
    )
    n_templates = tokenized.count()
    doc_freq = count("*").over(Window.partitionBy("term"))
    term_stats = _term_frequencies(tokenized, "template").withColumn(
        "n_holding", doc_freq
    )
    vectors = _build_tfidf_vectors(term_stats, "template", n_templates).select(
        "template.*", "*"
    )
    required_word_cols = {
        "is_needed": array_contains("needs", col("term")),
        "n_needed": size("needs"),
    }
    return (
        materialize(vectors.withColumns(required_word_cols).drop("template", "needs")),
        n_templates,
    )


def _match_notices(
    notices: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each notice's best ``license`` and its ``similarity``. Notices with SPDX tags match on the tags only."""
    template_vectors, n_templates = _build_template_vectors(templates)
    has_tag = array_contains("passages.kind", TAG).alias("has_tag")
    passages = notices.select("notice", has_tag, posexplode("passages")).select(
        "*", "col.*"
    )
    tokenized = passages.filter(col("has_tag") == (col("kind") == TAG)).withColumn(
        "words", extract_words(col("text"))
    )
    n_qualifiers = size(array_intersect("words", lit(QUALIFIERS))).alias("n_qualifiers")
    passage = struct("notice", "pos", "kind", "extent", n_qualifiers)
    passage_terms = _term_frequencies(
        tokenized.withColumn("passage", passage), "passage"
    )
    term_stats = join_lookup_table(
        passage_terms, template_vectors.select("term", "n_holding").distinct(), ["term"]
    )
    shared_terms = join_lookup_table(
        _build_tfidf_vectors(term_stats, "passage", n_templates),
        template_vectors,
        ["term"],
        "inner",
    )

    template_kind = col("kind")
    passage_kind = col("passage.kind")
    comparable = shared_terms.filter(
        (template_kind == passage_kind)
        | ((template_kind == WORDING) & (passage_kind == TITLE))
    )
    scored = comparable.groupBy("passage", "license", "kind", "digest", "n_needed").agg(
        # Round so that floating-point summation order can't break a tie.
        F.round(F.sum(col("passage_weight") * col("template_weight")), 9).alias(
            "similarity"
        ),
        (count_if("is_needed") == col("n_needed")).alias("has_needed"),
        count_if(col("term").isin(QUALIFIERS)).alias("n_shared"),
    )
    is_similar = col("similarity") >= when(template_kind == TAG, 1).otherwise(
        min_similarity
    )
    candidates = scored.filter(
        is_similar
        & col("has_needed")
        & (col("n_shared") == col("passage.n_qualifiers"))
    )
    sort_key = struct(
        template_kind == WORDING, -col("passage.extent"), -col("similarity"), "license"
    )
    best_match = min_by(struct("license", "similarity"), sort_key)
    return (
        candidates.groupBy("passage.notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _resolve_inherited_licenses(scanned: DataFrame, matched: DataFrame) -> DataFrame:
    """Resolve each directory's inherited licence by joining its ancestor paths to directories with licence files."""
    best_match = min_by("stated", struct(-zeroifnull("similarity"), "license", "path"))
    by_directory = matched.filter("is_license_file").groupBy(
        "repository", col("directory").alias("ancestor")
    )
    licensed_dirs = materialize(
        by_directory.agg(best_match.alias("own")).select(
            "repository", "ancestor", "own.*"
        )
    )

    directories = scanned.select("repository", "directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), regexp_count("directory", lit("/"))))
    )
    ancestor = expr(
        "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"
    )
    candidates = join_lookup_table(
        depths.withColumn("ancestor", ancestor),
        licensed_dirs,
        ["repository", "ancestor"],
        "inner",
    )
    nearest = max_by(struct("license", "similarity", "path"), "depth")
    return candidates.groupBy("repository", "directory").agg(
        nearest.alias("handed_down")
    )
