"""Detect the license of every file in a set of repositories.

License files, and legal notices in other files, are matched to templates by the cosine similarity
of their sparse TF-IDF vectors, using a join on terms. A file with no notice of its own inherits
from the license file in its nearest ancestor directory, using a join on paths. Notices and
directories are deduplicated, so each is scored or resolved only once.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.frames import let, sequence_from_one, store, extract_words
from tillsight.operators.joins import fits_broadcast
from tillsight.runtime import create_literal_df

MIN_SIMILARITY = 0.6
# Assigned to license files that match no template.
UNRECOGNISED = "NOASSERTION"
# Many files reserve all rights and then grant a license, so this is only a fallback.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# A notice spans lines containing these keywords, each within NOTICE_GAP lines of the previous one.
LEGAL_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "liabilit",
    "damage",
    "software",
    "public domain",
)
NOTICE_GAP = 4

# Copyright holders and years do not help identify the license.
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^[^\w\n]*+copyright\s*(\(c\)|©|\d{4}).*?(?=all rights reserved|licen[cs]ed|released|$)"
# The title is the first two non-blank lines after any leading copyright or rights-reserved lines.
_TITLE_PATTERN = (
    r"^(?:\s*+[^\n]*(?:copyright|rights reserved)[^\n]*+)*+(\s*+[^\n]*+\s*+[^\n]*+)"
)
_TOKEN_PATTERN = r"\d+(?:\.\d+)*+|\p{L}[\p{L}\d]*"


def load_common_templates(spark: SparkSession) -> DataFrame:
    """Load ``license, text`` rows for common licenses: full texts, notices, titles and SPDX tags."""
    package = package_files(__package__)
    content = package.joinpath("license_templates.txt").read_text("utf-8")
    templates = [
        tuple(entry.split("\n", 1))
        for entry in content.split("\n\n")
        if entry[0] != "#"
    ]
    for file in sorted(
        package.joinpath("license_texts").iterdir(), key=lambda file: file.name
    ):
        templates.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    spdx_tags = [(name, f"SPDX-License-Identifier: {name}") for name in dict(templates)]
    return create_literal_df(
        spark, templates + spdx_tags, "license string, text string"
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the keys, ``license`` and evidence for each ``doc_id, repo, path, text`` row.

    ``origin`` is ``license_file`` for a license file, ``header`` for a notice anywhere in the
    file's own text, ``inherited`` or ``none``. ``evidence_path`` is the matched file and
    ``similarity`` its cosine similarity. An unmatched license file gets ``NOASSERTION`` and
    overrides those in ancestor directories. The best match is used, with ties broken by ascending
    license and path; a bare "all rights reserved" ranks below any license.

    Null and empty texts have no notice; long texts are not truncated. A null ``repo`` is treated as
    its own repository. A file with a null ``path`` neither inherits nor propagates a license. Empty
    and ``.`` path segments are ignored. Duplicate rows get identical results, and empty input gives
    empty output.
    """
    if templates is None:
        templates = load_common_templates(files.sparkSession)
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = F.ifnull(F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False))
    parsed_files = store(
        files.select("doc_id", "repo", "path", "text").select(
            F.struct("doc_id", "repo", "path", F.hash("text").alias("checksum")).alias(
                "file"
            ),
            _directory_key(F.col("repo"), let(segments, _parent_path)).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            _extract_notices(F.col("text"), is_license_file).alias("notices"),
        )
    )

    notices = parsed_files.select(
        "file", F.explode("notices").alias("text")
    ).withColumn("notice", F.unhex(F.md5("text")))
    matches = match_templates(notices.select("notice", "text").distinct(), templates)
    rank = F.when(F.col("license") == ALL_RIGHTS_RESERVED, 0.0).otherwise(
        -F.col("similarity")
    )
    evidence = F.struct(rank.alias("rank"), "license", "file.path", "similarity")
    direct_matches = store(
        notices.join(
            store(matches.filter(F.col("similarity") >= min_similarity)), "notice"
        )
        .groupBy("file")
        .agg(F.min(evidence).alias("own"))
    )
    fallback_evidence = F.struct(
        F.lit(0.0).alias("rank"),
        F.lit(UNRECOGNISED).alias("license"),
        "file.path",
        F.lit(None).cast("double").alias("similarity"),
    )
    classified_files = store(
        parsed_files.drop("notices")
        .join(direct_matches, "file", "left")
        .withColumn(
            "own",
            F.coalesce("own", F.when(F.col("is_license_file"), fallback_evidence)),
        )
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.isnotnull("own"), "header")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    resolved = F.coalesce("own", "inherited")
    return classified_files.join(
        _resolve_inherited_licenses(classified_files), "directory", "left"
    ).select(
        "file.doc_id",
        "file.repo",
        "file.path",
        resolved["license"].alias("license"),
        origin.alias("origin"),
        resolved["path"].alias("evidence_path"),
        resolved["similarity"].alias("similarity"),
    )


def match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the nearest template's ``license`` and ``similarity`` for each ``notice, text`` row.

    Terms are word unigrams and bigrams, weighted by ``1 + ln(count)`` times their IDF across
    licenses. Out-of-vocabulary terms get the highest IDF. Notices with no matching term are dropped.
    """
    templates = templates.dropna(subset=["license", "text"]).select(
        "license",
        F.xxhash64("license", "text").alias("template"),
        _tokenize(F.lower("text")).alias("text"),
    )
    template_tf = store(
        _compute_term_frequencies(templates.distinct(), "license", "template")
    )
    n_licenses = template_tf.select("license").distinct().count()

    def idf(doc_freq: Column) -> Column:
        return F.log((1 + n_licenses) / (1 + doc_freq)) + 1

    vocabulary = store(
        template_tf.groupBy("term").agg(idf(F.count_distinct("license")).alias("idf"))
    )
    template_vectors = template_tf.join(vocabulary, "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    norms = template_vectors.groupBy("template").agg(_l2_norm("weight").alias("norm"))
    postings = store(
        template_vectors.join(norms, "template").select(
            "term",
            "license",
            "template",
            (F.col("weight") / F.col("norm")).alias("unit"),
        )
    )
    if fits_broadcast(postings):
        vocabulary = F.broadcast(vocabulary)
        postings = F.broadcast(postings)

    notice_vectors = (
        _compute_term_frequencies(notices, "notice")
        .join(vocabulary, "term", "left")
        .withColumn("weight", F.col("tf") * F.ifnull("idf", idf(F.lit(0))))
    )
    cosine = F.round(F.col("dot") / F.col("norm"), 9)
    return (
        notice_vectors.join(postings, "term")
        .groupBy("notice", "license", "template")
        .agg(F.sum(F.col("weight") * F.col("unit")).alias("dot"))
        .join(
            notice_vectors.groupBy("notice").agg(_l2_norm("weight").alias("norm")),
            "notice",
        )
        .groupBy("notice")
        .agg(F.min(F.struct((-cosine).alias("rank"), "license")).alias("best"))
        .select("notice", "best.license", (-F.col("best.rank")).alias("similarity"))
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract distinct tokenized legal passages, plus the title and full text of a license file.

    Other files also get their concatenated passages, since a long license can span several.
    """

    def has_legal_keyword(fragment: Column) -> Column:
        return F.exists(
            F.array(*map(F.lit, LEGAL_WORDS)), lambda word: fragment.contains(word)
        )

    def extract_passages(lines: Column) -> Column:
        def split_on_gaps(keyword_lines: Column) -> Column:
            def is_boundary(line: Column, neighbor_index: Column) -> Column:
                return F.ifnull(
                    F.abs(F.get(keyword_lines, neighbor_index) - line) > NOTICE_GAP,
                    F.lit(True),
                )

            return F.zip_with(
                F.filter(keyword_lines, lambda line, i: is_boundary(line, i - 1)),
                F.filter(keyword_lines, lambda line, i: is_boundary(line, i + 1)),
                lambda first, last: F.array_join(
                    F.slice(lines, first, last - first + 1), "\n"
                ),
            )

        line_numbers = F.filter(
            sequence_from_one(F.size(lines)),
            lambda n: has_legal_keyword(F.element_at(lines, n)),
        )
        return let(line_numbers, split_on_gaps)

    def build_candidates(lower: Column) -> Column:
        passages = F.when(
            has_legal_keyword(lower), let(F.split(lower, "\n"), extract_passages)
        ).otherwise(F.array())
        title_lines = F.regexp_extract(lower, _TITLE_PATTERN, 1)
        title = F.when(
            is_license_file & ~title_lines.rlike("copyright|rights reserved"),
            title_lines,
        )

        def add_title_and_full_text(parts: Column) -> Column:
            full_text = F.when(is_license_file, lower).otherwise(
                F.array_join(parts, "\n")
            )
            return F.array_union(parts, F.array(title, full_text))

        candidates = F.array_compact(let(passages, add_title_and_full_text))
        return F.array_distinct(F.array_remove(F.transform(candidates, _tokenize), ""))

    return let(F.lower(text), build_candidates)


def _tokenize(lower: Column) -> Column:
    """Tokenize lowercase text into space-separated words and version numbers."""
    return F.array_join(
        extract_words(
            F.regexp_replace(lower, _COPYRIGHT_HOLDER_PATTERN, ""), _TOKEN_PATTERN
        ),
        " ",
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    def add_bigrams(words: Column) -> Column:
        starts = sequence_from_one(F.size(words) - 1)
        bigrams = F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, 2), " ")
        )
        return F.concat(words, bigrams)

    terms = texts.select(
        *keys, F.explode(let(F.split("text", " "), add_bigrams)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _l2_norm(weight_col: str) -> Column:
    return F.sqrt(F.sum(F.col(weight_col) ** 2))


def _resolve_inherited_licenses(classified_files: DataFrame) -> DataFrame:
    """Map each directory with files to the evidence of the nearest license file in or above it."""
    declared_licenses = store(
        classified_files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    repo = F.col("directory.repo")
    segments = F.col("directory.steps")
    ancestors = (
        classified_files.select("directory")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size(segments))))
        .withColumn(
            "ancestor", _directory_key(repo, F.slice(segments, 1, F.col("depth")))
        )
    )
    return store(
        ancestors.join(declared_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("declared", "depth").alias("inherited"))
    )


def _directory_key(repo: Column, steps: Column) -> Column:
    return F.struct(repo.alias("repo"), steps.alias("steps"))


def _parent_path(steps: Column) -> Column:
    return F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(0)))
