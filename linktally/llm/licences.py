"""Detect each file's licence from a notice in its text or from the nearest licence file up the directory tree."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.llm.arrays import KeyIndex, count_by_group, concat_ranges, find_runs
from linktally.llm.licence_templates import TEMPLATES
from linktally.llm.tables import scratch_tables
from linktally.llm.tasks import Columns, apply_text_udf
from linktally.llm.words import TokenizedTexts
from linktally.sinks.scratch import materialized

UNRECOGNISED = "NOASSERTION"
OWN_TEXT, INHERITED = "own text", "inherited"

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w-]+|\.lesser)?(\.(txt|md|rst))?$"
)
# Avoid false positives: one or two words, such as a bare licence name, can have a high cosine similarity.
_MIN_SHARED_WORDS = 3


class LicenceMatcher:
    """Matches texts to licence templates by cosine similarity of sparse word-level TF-IDF vectors.

    Each line, paragraph and block is compared, as is the full text. IDF is computed across licences, so words that
    distinguish them get the highest weight. Out-of-vocabulary words are weighted like words common to all licences.
    """

    def __init__(
        self, templates: Sequence[tuple[str, str]] = TEMPLATES, min_cosine: float = 0.8
    ) -> None:
        self._licences, texts = zip(*sorted(templates))
        self._min_cosine = min_cosine
        words = TokenizedTexts(texts)
        first_idx, counts = count_by_group(words.owners, words.hashes)
        order = np.argsort(words.hashes[first_idx], kind="stable")
        terms = words.hashes[first_idx][order]
        self._templates = words.owners[first_idx][order]
        counts = counts[order]
        self._starts, self._sizes = find_runs(terms)
        self._terms = KeyIndex(terms[self._starts])
        self._lengths = words.counts

        doc_freq = Counter(
            term
            for term, _ in {
                (term, self._licences[i]) for term, i in zip(terms, self._templates)
            }
        )
        n_licences = len(set(self._licences))
        self._idf = 1 + np.log(
            n_licences
            / np.array([*(doc_freq[term] for term in self._terms.keys), n_licences])
        )
        weights = (1 + np.log(counts)) * np.repeat(self._idf[:-1], self._sizes)
        self._weights = (
            weights / np.sqrt(np.bincount(self._templates, weights**2))[self._templates]
        )

    def match(self, texts: list[str]) -> Columns:
        """Return the licence and cosine similarity for each text, or nulls if nothing matches.

        Each passage is matched to its most similar template, with ties broken by licence name. The match covering the
        most words is chosen for each text, so a full licence takes precedence over an "All rights reserved" line.
        """
        words = TokenizedTexts(texts)
        best = [(0.0, None, None)] * len(texts)
        for is_start in _passage_starts(words):
            passages, templates, cosines = self._closest(
                np.cumsum(is_start) - 1, words.hashes
            )
            for text_idx, template_idx, cosine in zip(
                words.owners[is_start][passages], templates, cosines
            ):
                if (coverage := cosine * self._lengths[template_idx]) > best[text_idx][
                    0
                ]:
                    best[text_idx] = coverage, self._licences[template_idx], cosine
        return list(zip(*best))[1:]

    def _closest(
        self, passage_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching passages with the best template and cosine similarity for each."""
        first_idx, counts = count_by_group(passage_ids, hashes)
        passages = passage_ids[first_idx]
        terms = self._terms.find(hashes[first_idx])
        weights = (1 + np.log(counts)) * self._idf[terms]
        weights /= np.sqrt(np.bincount(passages, weights**2))[passages]

        # The norm of a vector's in-vocabulary component is an upper bound on its cosine similarity to any template.
        can_match = (
            np.bincount(passages, weights**2 * (terms >= 0)) >= self._min_cosine**2
        )
        entries = np.flatnonzero(can_match[passages] & (terms >= 0))
        sizes = self._sizes[terms[entries]]
        shape = (can_match.sum(), len(self._licences))
        postings = concat_ranges(self._starts[terms[entries]], sizes)
        cells = (
            np.repeat((np.cumsum(can_match) - 1)[passages[entries]], sizes) * shape[1]
            + self._templates[postings]
        )
        cosines = np.bincount(
            cells,
            np.repeat(weights[entries], sizes) * self._weights[postings],
            np.prod(shape),
        )
        has_min_overlap = (
            np.bincount(cells, minlength=len(cosines)) >= _MIN_SHARED_WORDS
        )
        cosines = np.round(cosines * has_min_overlap, 9).reshape(shape)
        is_match = cosines.max(axis=1) >= self._min_cosine
        return (
            np.flatnonzero(can_match)[is_match],
            cosines[is_match].argmax(axis=1),
            cosines[is_match].max(axis=1),
        )


def scan_licences(files: DataFrame, matcher: LicenceMatcher | None = None) -> DataFrame:
    """Return doc_id, path, licence, cosine, basis and licence_path for each row of `files` (doc_id, path, text).

    A notice in the file's own text takes precedence. Otherwise the licence is inherited from the nearest licence file
    (LICENSE, COPYING, etc.) in the same folder or an ancestor. licence_path identifies the file the licence came from.
    A licence file that matches no template yields NOASSERTION and still overrides those in ancestor folders. If a
    folder has several licence files, the one with the highest cosine similarity is used, with ties broken by path.
    If there is neither a notice nor a licence file, the last four columns are null.

    Null or empty text has no notice, and a file with a null path has no folder. Duplicate rows are preserved. Empty
    input produces empty output.
    """
    match = apply_text_udf(
        files.sparkSession,
        (matcher or LicenceMatcher()).match,
        "licence STRING, cosine DOUBLE",
        "text",
    )
    is_licence_file = F.col("path").rlike(_LICENCE_FILE_PATTERN)
    licence = F.coalesce("own.licence", F.when(is_licence_file, UNRECOGNISED)).alias(
        "licence"
    )
    detection = F.when(
        licence.isNotNull(),
        F.struct(licence, "own.cosine", F.col("path").alias("licence_path")),
    )
    with scratch_tables(files.sparkSession) as store:
        scanned = store(
            files.select("doc_id", "path", match.alias("own"), _folder()).withColumn(
                "own", detection
            )
        )
        best_match = F.min_by(
            "own", F.struct(-F.zeroifnull("own.cosine"), "path")
        ).alias("inherited")
        declared = store(
            scanned.filter(is_licence_file)
            .groupBy(F.col("folder").alias("ancestor"))
            .agg(best_match)
        )
        ancestors = (
            scanned.select("folder")
            .distinct()
            .withColumn("ancestor", F.explode(_ancestor_paths()))
        )
        nearest_licence = F.max_by("inherited", F.length("ancestor")).alias("inherited")
        inherited = store(
            ancestors.join(declared, "ancestor").groupBy("folder").agg(nearest_licence)
        )

        basis = F.when(F.col("own").isNotNull(), OWN_TEXT).when(
            F.col("inherited").isNotNull(), INHERITED
        )
        resolved = scanned.join(inherited, "folder", "left").withColumn(
            "found", F.coalesce("own", "inherited")
        )
        return materialized(
            resolved.withColumn("basis", basis).select(
                "doc_id",
                "path",
                "found.licence",
                "found.cosine",
                "basis",
                "found.licence_path",
            )
        )


def _passage_starts(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the distinct masks marking the first word of each line, paragraph, block and text.

    Paragraphs are separated by any line without words, and blocks by empty lines.
    """
    starts_text = np.diff(words.owners, prepend=-1) > 0
    line_feeds = np.flatnonzero(words.code_points == ord("\n"))
    gaps = np.diff(line_feeds)
    empty_lines = line_feeds[1:][
        (gaps == 1) | (gaps == 2) & (words.code_points[line_feeds[1:] - 1] == ord("\r"))
    ]
    line_deltas = np.diff(np.searchsorted(line_feeds, words.starts), prepend=0)
    starts_block = np.diff(np.searchsorted(empty_lines, words.starts), prepend=0) > 0
    segmentations = (
        line_deltas > 0,
        starts_text | (line_deltas > 1),
        starts_text | starts_block,
        starts_text,
    )
    # Deduplicate by passage count: each segmentation refines the next, so equal counts imply identical masks.
    return list({is_start.sum(): is_start for is_start in segmentations}.values())


def _folder() -> Column:
    """Return the path up to and including its last slash."""
    return F.left(
        "path", F.length("path") - F.length(F.substring_index("path", "/", -1))
    ).alias("folder")


def _ancestor_paths() -> Column:
    """Return the folder and all of its ancestors, including the empty root path."""
    depths = F.sequence(F.lit(0), F.size(F.split("folder", "/")) - 1)
    return F.transform(
        depths,
        lambda depth: F.array_join(
            F.array_append(F.slice(F.split("folder", "/"), 1, depth), ""), "/"
        ),
    )
