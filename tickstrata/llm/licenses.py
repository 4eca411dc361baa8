"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

A *passage* is an entire license file, its title, or a notice anywhere in a text; see
:mod:`tickstrata.llm.license_notices`. Each distinct passage is scored against the templates using the
cosine similarity of sparse TF-IDF vectors of unigrams and bigrams, implemented as a join on shared terms.
IDF is based on the number of licenses that use a term, so a file's score is independent of the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstrata.functions.binding import let
from tickstrata.llm.license_notices import NoticeFinder
from tickstrata.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from tickstrata.llm.rows import document_id, document_text
from tickstrata.operators.matching import Lookup
from tickstrata.operators.skew import salted_join
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.5

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][^.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"
)
_SENTENCE_BOUNDARY_PATTERN = r"\r\n?|\n|(?<=\p{L}{2}[.!?]|[0-9][.]) "
# Out-of-vocabulary terms, such as names and years, get a low but nonzero weight.
_UNKNOWN_TERM_IDF = 1.0
# Maximum lines in a title, and the minimum similarity for a title match to determine a license file's license.
_TITLE_LINES, _TITLE_SIMILARITY = 2, 0.8
# Match types, highest priority first.
_TITLED, _GRANTED, _RESERVED, _UNMATCHED = range(4)


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ``license`` and supporting evidence for each row (``doc_id``, ``repository``, ``path``, ``text``).

    ``basis`` is ``own`` if the file contains a notice or is a license file, and ``inherited`` if the license
    comes from the nearest enclosing folder with a license file in the same repository. Otherwise it is
    ``none``, and ``license``, ``similarity`` and the ``evidence`` path are null. A license file that matches
    no template, such as an empty file, is ``NOASSERTION`` and still overrides those in parent folders.

    Long licenses cite other licenses, so a match on a license file's title has the highest priority. Next,
    a license grant outranks a bare "All rights reserved". Ties are broken by highest similarity, then by name.

    Null text is treated as empty, null repositories form one group, and rows with a null path never inherit
    a license. Duplicate rows and rows with a null or duplicate ID or path each get a result. Extra columns
    are ignored, and empty input produces empty output.
    """
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    inverted_index = _build_inverted_index(files_df.sparkSession, templates)
    notices = _extract_notices(
        F.col("text"), _build_notice_finder(templates, inverted_index, min_similarity)
    )
    parsed_df = materialize(
        files_df.select(document_id(), "repository", "path", document_text()).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "repository",
            "path",
            _folder(
                F.col("repository"),
                F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
            ).alias("folder"),
            is_license_file.alias("is_license_file"),
            F.concat(
                notices, F.when(is_license_file, F.array("text")).otherwise(F.array())
            ).alias("passages"),
            F.when(is_license_file, _extract_title_candidates(F.col("text")))
            .otherwise(F.array())
            .alias("titles"),
        )
    )
    fallback_match = F.when(
        F.col("is_license_file"),
        _build_match_struct(F.lit(UNRECOGNISED), F.lit(None).cast("double")),
    )
    classified_df = materialize(
        parsed_df.drop("passages", "titles")
        .join(
            _find_direct_matches(parsed_df, inverted_index, min_similarity),
            "row",
            "left",
        )
        .withColumn(
            "own",
            F.coalesce("own", fallback_match).withField("evidence", F.col("path")),
        )
    )
    resolved_match = F.coalesce("own", "inherited")
    return salted_join(
        classified_df, _find_inherited_matches(classified_df), ["folder"], "row", "left"
    ).select(
        "doc_id",
        "repository",
        "path",
        *[
            resolved_match[name].alias(name)
            for name in ("license", "similarity", "evidence")
        ],
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("basis"),
    )


def compute_template_similarities(
    passages_df: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return the highest template ``similarity`` for each ``passage`` and ``license``.

    The input needs a unique ``passage`` key and a ``text`` column. Licenses that share no terms with a
    passage are omitted.
    """
    return _compute_cosine_similarities(
        passages_df, _build_inverted_index(passages_df.sparkSession, templates)
    )


def _compute_cosine_similarities(
    passages_df: DataFrame, inverted_index: Lookup
) -> DataFrame:
    terms_df = inverted_index.join_to(
        _compute_term_frequencies(passages_df, "passage"), "passage", "left"
    )
    tf_idf = F.col("frequency") * F.coalesce("idf", F.lit(_UNKNOWN_TERM_IDF))
    norms_df = terms_df.groupBy("passage").agg(
        F.sqrt(F.sum(tf_idf * tf_idf)).alias("length")
    )
    return (
        terms_df.select("passage", tf_idf.alias("own_weight"), F.inline("postings"))
        .groupBy("passage", "license", "template")
        .agg(F.sum(F.col("own_weight") * F.col("weight")).alias("product"))
        .join(norms_df, "passage")
        .groupBy("passage", "license")
        .agg(F.round(F.max(F.col("product") / F.col("length")), 9).alias("similarity"))
    )


def _folder(repository: Column, path_parts: Column) -> Column:
    return F.struct(repository.alias("repository"), path_parts.alias("parts"))


def _build_match_struct(license_id: Column, similarity: Column) -> Column:
    """Build a match struct with fields ordered so that the best match sorts first."""
    match_type = (
        F.when(license_id == UNRECOGNISED, _UNMATCHED)
        .when(license_id == ALL_RIGHTS_RESERVED, _RESERVED)
        .otherwise(_GRANTED)
    )
    sort_key = F.struct(match_type.alias("kind"), (-similarity).alias("distance"))
    return F.struct(
        sort_key.alias("order"),
        license_id.alias("license"),
        similarity.alias("similarity"),
    )


def _build_notice_finder(
    templates: Sequence[Template], inverted_index: Lookup, min_similarity: float
) -> NoticeFinder:
    """Build a notice finder with the same terms and weights used for cosine similarity.

    Its size scales with the templates, not the corpus.
    """
    templates_df = _build_template_table(
        inverted_index.rows.sparkSession, templates
    ).select("license", _normalize_text(F.col("text")))
    term_rows = inverted_index.rows.select(
        "term", "idf", "postings.template", "postings.weight"
    ).collect()
    postings_by_term = {
        term: (idf, template_ids, weights)
        for term, idf, template_ids, weights in term_rows
    }
    return NoticeFinder(
        [Template(*row) for row in templates_df.collect()],
        postings_by_term,
        _UNKNOWN_TERM_IDF,
        min_similarity,
    )


def _extract_notices(text: Column, finder: NoticeFinder) -> Column:
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [finder.notices(segments.as_py()) for segments in texts],
            pa.list_(pa.string()),
        )

    normalized_segments = F.transform(
        F.split(text, _SENTENCE_BOUNDARY_PATTERN),
        lambda segment: F.when(segment.rlike(r"\S"), _normalize_text(segment)),
    )
    return F.arrow_udf(find_notices, "array<string>")(normalized_segments)


def _extract_title_candidates(text: Column) -> Column:
    """Extract candidate license titles: the first non-blank line, alone and combined with the following lines."""
    patterns = [
        rf"\A(?:\s*+[^\r\n]++){{1,{num_lines}}}"
        for num_lines in range(1, _TITLE_LINES + 1)
    ]
    return F.array_distinct(
        F.array(*[F.regexp_extract(text, pattern, 0) for pattern in patterns])
    )


def _words(text: Column) -> Column:
    """Split text into lowercase words, keeping version numbers such as 2.0 intact."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+){0,3}"), 0
    )


def _normalize_text(text: Column) -> Column:
    return F.array_join(_words(text), " ")


def _compute_term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term ``frequency`` of each unigram and bigram."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    terms_df = texts_df.select(
        *keys, F.explode(let(_words(F.col("text")), append_bigrams)).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    return literal_table(
        spark, rows, "template int, license string, text string"
    ).coalesce(1)


def _build_inverted_index(spark: SparkSession, templates: Sequence[Template]) -> Lookup:
    """Map each template term to its ``idf`` and its weight in each template's L2-normalized vector."""
    templates_df = _build_template_table(spark, templates)
    license_count = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    tf_idf = F.col("frequency") * F.col("idf")
    postings_df = (
        _compute_term_frequencies(templates_df, "license", "template")
        .withColumn(
            "idf",
            F.log(
                (len({template.license for template in templates}) + 1) / license_count
            ),
        )
        .withColumn(
            "weight",
            tf_idf
            / F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("license", "template", "weight")).alias("postings")
        )
    )
    return Lookup(postings_df, ["term"])


def _find_direct_matches(
    parsed_df: DataFrame, inverted_index: Lookup, min_similarity: float
) -> DataFrame:
    """Return the best match among each row's passages. Passages are deduplicated across files before scoring."""
    exploded_passages = F.posexplode(F.concat("titles", "passages")).alias("at", "text")
    passages_df = parsed_df.select(
        "row", F.size("titles").alias("n_titles"), exploded_passages
    ).withColumns(
        {
            "is_title": F.col("at") < F.col("n_titles"),
            "passage": F.unhex(F.sha2("text", 256)),
        }
    )
    best_matches_df = (
        _compute_cosine_similarities(
            passages_df.select("passage", "text").distinct(), inverted_index
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(
            F.min(_build_match_struct(F.col("license"), F.col("similarity"))).alias(
                "own"
            )
        )
    )
    direct_match = F.col("own")
    is_title_match = (
        F.col("is_title")
        & (direct_match.similarity >= _TITLE_SIMILARITY)
        & (direct_match.order.kind == _GRANTED)
    )
    ranked_match = F.when(
        is_title_match, direct_match.withField("order.kind", F.lit(_TITLED))
    ).otherwise(direct_match)
    return (
        salted_join(passages_df.drop("text"), best_matches_df, ["passage"], "row")
        .groupBy("row")
        .agg(F.min(ranked_match).alias("own"))
    )


def _find_inherited_matches(classified_df: DataFrame) -> DataFrame:
    """Return each folder's best license file match, from the folder itself or the nearest ancestor that has one."""
    folder_licenses_df = (
        classified_df.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min("own").alias("own"))
    )
    ancestors_df = (
        classified_df.filter(F.isnotnull("path"))
        .select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("folder.parts"))))
        .withColumn(
            "ancestor",
            _folder(
                F.col("folder.repository"), F.slice("folder.parts", 1, F.col("depth"))
            ),
        )
    )
    ancestor_licenses_df = salted_join(
        ancestors_df, folder_licenses_df, ["ancestor"], "folder"
    )
    return ancestor_licenses_df.groupBy("folder").agg(
        F.max_by("own", "depth").alias("inherited")
    )
