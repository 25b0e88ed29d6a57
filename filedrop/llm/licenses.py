"""Detect the licence of each file across source repositories, using only built-in Spark functions.

Notices within files, and entire licence files, are matched against templates by TF-IDF cosine
similarity. Vectors are stored as sparse ``(text, term, weight)`` rows, so similarity is computed with
a join on the term, and texts are deduplicated so that each is scored once. A file without a notice
inherits from the licence file in its own folder or the nearest ancestor folder.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filedrop.functions.sql import sql_text
from filedrop.llm.frames import (
    broadcast_if_small,
    columns_except,
    store,
    materialize_result,
)
from filedrop.llm.license_texts import PROPRIETARY, TEMPLATES
from filedrop.operators.skew import skew_join
from filedrop.session import get_task_count

# SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

# Consecutive lines that each contain one of these keywords (case-insensitive) are also treated as one notice.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/]*|\.(txt|md|rst|lesser))?\z"
)
# Matches a block of consecutive comment lines, or otherwise a single line.
_BLOCK_PATTERN = r"(?md)^(?:[ \t]*+(?:#|//|/\*|\*|--|;|%|<!--).*+\n?)++|^.++"
_WORD_PATTERN = r"[0-9]++(?:\.[0-9]++)*+|\p{L}++"
_RESULT_COLUMNS = ("license", "similarity", "license_path", "inherited")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the ``license`` of each ``(repo, path, text)`` row and drop the ``text`` column.

    Candidate notices are comment blocks, single lines, and consecutive lines containing any of the
    ``LICENSE_KEYWORDS``, anywhere in the file. For licence files, the full text and each paragraph are
    also candidates. The notice most similar to one of the ``(license, text)`` templates determines the
    licence, provided it scores at least ``min_similarity``. Any licence takes precedence over a bare
    "all rights reserved", and ties are broken alphabetically by licence, then path. An unmatched
    licence file yields ``NOASSERTION``, for itself and for the files that inherit from it.

    ``similarity`` is the cosine similarity, ``license_path`` is the file the licence came from, and
    ``inherited`` is true if that is a different file. All four output columns are null if no licence
    applies. A null text has no notices, rows with a null path are excluded from inheritance in both
    directions, and a null ``repo`` is treated as its own repository. Duplicate rows get the same
    result. Other columns are preserved unless their names collide with an output column.
    """
    if not templates:
        raise ValueError("give at least one template")

    def build_result() -> DataFrame:
        weights_df = _template_weights(files.sparkSession, templates)
        scanned_df = store(
            _with_notices(files, _max_word_contributions(weights_df), min_similarity)
        )
        matches_df = store(_match_licenses(scanned_df, weights_df, min_similarity))
        detected_df = skew_join(
            scanned_df.drop("notices"),
            broadcast_if_small(matches_df),
            ["notices_id"],
            "left",
        )
        detected_df = detected_df.withColumn(
            "license",
            F.expr(f"coalesce(license, if(is_license_file, '{UNRECOGNISED}', NULL))"),
        )
        joined_df = skew_join(
            detected_df,
            broadcast_if_small(store(_find_nearest_license_files(detected_df))),
            ["folder"],
            "left",
        )
        result_sql = "if(license IS NULL, above, struct(license, similarity, path AS license_path, false AS inherited))"
        return joined_df.selectExpr("row", f"{result_sql} AS found").select(
            "row.*", "found.*"
        )

    return materialize_result(files.sparkSession, build_result)


def _max_word_contributions(weights_df: DataFrame) -> dict[str, float]:
    """Return each word's maximum contribution to any template's squared norm. Bigrams count towards their rarer word.

    By the Cauchy-Schwarz inequality, the sum over a text's distinct words is an upper bound on its
    squared cosine similarity to any template.
    """
    rows_by_term = {row.term: row for row in weights_df.collect()}
    contributions = Counter()
    for term, row in rows_by_term.items():
        rarest_word = max(
            term.split(" "), key=lambda word: (rows_by_term[word].idf, word)
        )
        for posting in row.postings:
            contributions[rarest_word, posting.template] += posting.weight**2
    return {
        word: contribution
        for (word, _), contribution in reversed(contributions.most_common())
    }


def _tokenize_sql(text_sql: str) -> str:
    return f"regexp_extract_all(replace(lower({text_sql}), 'licenc', 'licens'), {sql_text(_WORD_PATTERN)}, 0)"


def _with_notices(
    files: DataFrame, contributions: dict[str, float], min_similarity: float
) -> DataFrame:
    def may_match_sql(text_sql: str) -> str:
        vocabulary_sql = (
            f"CAST(array({', '.join(map(sql_text, contributions))}) AS ARRAY<STRING>)"
        )
        contribution_sql = f"map_from_arrays({vocabulary_sql}, array({', '.join(f'{value}D' for value in contributions.values())}))[word]"
        upper_bound_sql = f"aggregate(array_intersect({vocabulary_sql}, {_tokenize_sql(text_sql)}), 0D, (total, word) -> total + {contribution_sql})"
        # Add a tolerance because similarities are rounded to six decimal places.
        return f"sqrt({upper_bound_sql}) + 1e-6 >= {min_similarity}"

    def has_keyword_sql(text_sql: str) -> str:
        predicate_sql = " OR ".join(
            f"contains(lowered, '{keyword}')" for keyword in LICENSE_KEYWORDS
        )
        return f"exists(array(lower({text_sql})), lowered -> {predicate_sql})"

    blocks_sql = f"regexp_extract_all(text, {sql_text(_BLOCK_PATTERN)}, 0)"
    keyword_lines_sql = f"array_join(transform(split(text, '\n'), line -> if({has_keyword_sql('line')}, line, '')), '\n')"
    keyword_blocks_sql = f"split({keyword_lines_sql}, '\n\n+')"
    notices_sql = f"""concat(
        filter({blocks_sql}, part -> {may_match_sql("part")}),
        if({has_keyword_sql("text")}, filter({keyword_blocks_sql}, part -> {has_keyword_sql("part")}), array()),
        if(is_license_file, array_prepend(split(text, {sql_text(r"\n[ \t\r]*+\n")}), text), array()))"""
    normalized_df = files.select(
        F.struct(*columns_except(files, "text", *_RESULT_COLUMNS)).alias("row"),
        F.expr("coalesce(string(text), '') AS text"),
        F.expr("string(path) AS path"),
        F.expr(
            f"coalesce(path RLIKE {sql_text(_LICENSE_FILE_PATTERN)}, false) AS is_license_file"
        ),
        # Prefix the path segments with the repo so that a folder is a single-column join key.
        F.expr(
            "array_prepend(array_remove(array_remove(split(path, '/'), ''), '.'), to_json(struct(repo))) AS names"
        ),
    )
    notices_df = normalized_df.selectExpr(
        "row",
        "path",
        "is_license_file",
        "slice(names, 1, size(names) - 1) AS folder",
        f"{notices_sql} AS notices",
    )
    return notices_df.withColumn("notices_id", F.md5(F.to_json("notices")))


def _term_counts(texts_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return each unigram and bigram ``term`` of each ``text`` with its log-scaled term frequency ``tf``."""
    words_df = texts_df.selectExpr(*key_columns, f"{_tokenize_sql('text')} AS words")
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    terms_df = words_df.selectExpr(
        *key_columns, f"explode(concat(words, {bigrams_sql})) AS term"
    )
    return terms_df.groupBy(*key_columns, "term").agg(F.expr("1 + ln(count(*)) AS tf"))


def _template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each term's ``idf`` (at most 1) and its L2-normalised weight per template."""
    rows = (
        f"({template_id}, {sql_text(license_id)}, {sql_text(text)})"
        for template_id, (license_id, text) in enumerate(templates)
    )
    templates_df = spark.sql(f"VALUES {', '.join(rows)} AS t(template, license, text)")
    # The templates are a small, fixed input, so coalesce to one partition to avoid a shuffle.
    terms_df = _term_counts(templates_df.coalesce(1), "template", "license")
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    with_idf_df = terms_df.withColumn(
        "idf", F.log1p(len(templates) / doc_frequency) / F.log1p(F.lit(len(templates)))
    )
    weight = F.expr(
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))"
    )
    by_term = with_idf_df.withColumn("weight", weight).groupBy("term", "idf")
    return store(
        by_term.agg(
            F.expr("collect_list(struct(template, license, weight)) AS postings")
        )
    )


def _match_licenses(
    scanned_df: DataFrame, weights_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each distinct notice list that matches a template."""
    notices_df = scanned_df.selectExpr(
        "notices_id", "explode(notices) AS text"
    ).withColumn("notice", F.md5("text"))
    similarities_df = _cosine_similarities(
        notices_df.select("notice", "text").distinct(), weights_df
    )
    candidates_df = similarities_df.where(F.col("similarity") >= min_similarity)
    sort_key_sql = f"struct(license = '{PROPRIETARY}' AS is_bare, -similarity AS distance, license, similarity)"
    best_per_notice_df = store(
        candidates_df.groupBy("notice").agg(F.expr(f"min({sort_key_sql}) AS best"))
    )
    matched_df = skew_join(
        notices_df.drop("text"), broadcast_if_small(best_per_notice_df), ["notice"]
    )
    best_match_df = matched_df.groupBy("notices_id").agg(F.min("best").alias("best"))
    return best_match_df.select("notices_id", "best.license", "best.similarity")


def _cosine_similarities(notices_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` between each ``notice`` and every template that shares a term with it.

    The texts are repartitioned by notice up front to avoid shuffling the much larger exploded terms.
    """
    spark = notices_df.sparkSession
    repartitioned_df = notices_df.repartition(
        max(get_task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))),
        "notice",
    )
    terms_df = skew_join(
        _term_counts(repartitioned_df, "notice"),
        broadcast_if_small(weights_df),
        ["term"],
        "left",
    )
    normalized_weight_sql = "tf * nvl(idf, 1) / sqrt(sum(pow(tf * nvl(idf, 1), 2)) OVER (PARTITION BY notice))"
    weight_pairs_df = terms_df.selectExpr(
        "notice", f"{normalized_weight_sql} AS own_weight", "postings"
    ).selectExpr("*", "inline(postings)")
    similarity = F.expr("round(sum(own_weight * weight), 6) AS similarity")
    return weight_pairs_df.groupBy("notice", "template", "license").agg(similarity)


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """For each ``folder``, return as ``above`` the match for the nearest licence file in it or an ancestor, if any."""
    inherited_match_sql = (
        "struct(license, similarity, path AS license_path, true AS inherited)"
    )
    sort_key_sql = f"struct(license = '{UNRECOGNISED}', license = '{PROPRIETARY}', -similarity, license, path)"
    folder_licenses = files.where("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = store(
        folder_licenses.agg(
            F.expr(f"min_by({inherited_match_sql}, {sort_key_sql}) AS above")
        )
    )
    folders_df = files.select("folder").distinct()
    ancestors_sql = "transform(folder, (name, i) -> slice(folder, 1, i + 1))"
    ancestors_df = folders_df.selectExpr(
        "folder", f"explode({ancestors_sql}) AS ancestor"
    )
    ancestor_licenses_df = skew_join(
        ancestors_df, broadcast_if_small(folder_licenses), ["ancestor"]
    )
    return ancestor_licenses_df.groupBy("folder").agg(
        F.expr("max_by(above, size(ancestor)) AS above")
    )
