"""Detect licence notices with a positional inverted index of their rarest words, using only built-in functions.

The first pass computes the document frequency of each word in the notices. Each notice is then indexed by its rarest
words: two more than its mismatch limit, so that any match includes at least two of them. In the second pass, each
indexed word in a document votes for a notice and its possible start positions, and starts with two votes are verified.
The index is embedded in the query plan, so neither pass shuffles documents.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.documents import with_pushdown_barrier, text_or_empty
from starkiln.llm.license_notices import NOTICES, Notice

MIN_SHARE = 0.75

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH_FIELDS = ("notice", "label", "start", "score")

# Minimum number of matching words, unless the notice itself is shorter.
_MIN_WORDS = 8
# Maximum shift, in words, that insertions or deletions may cause in key phrases and in the words of a long notice.
_POSITION_TOLERANCE = 4


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return doc_id, ``n_words`` and all licence ``matches``, sorted by start position, for each row of ``docs``.

    Words are runs of digits, ASCII letters and non-ASCII characters; only ASCII letters are lower-cased. A notice
    matches if at least ``min_share`` of its words are within four positions of where they are expected and all its key
    phrases are present. Short notices must match exactly. Each match has the ``notice`` index, its ``label``, the
    implied zero-based ``start`` word position, and a ``score``: the fraction of its words that match, weighted by
    inverse document frequency. Among neighbouring valid starts, the first with the most exact word matches is returned.

    Null or empty texts have no words or matches. Null ids and duplicate rows are preserved; other columns are ignored.
    Texts are never truncated, tied or overlapping matches are all returned, and empty input produces empty output.
    """
    tokenized_notices = [_words(notice.text) for notice in notices]
    if min(map(len, tokenized_notices), default=0) < 2:
        raise ValueError("a scan needs notices of at least two words")
    tokenized_docs = docs.select(
        "doc_id",
        F.regexp_extract_all(
            _lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0
        ).alias("words"),
    )
    idf = _inverse_document_frequencies(
        tokenized_docs, sorted({word for words in tokenized_notices for word in words})
    )
    min_match_counts = [
        max(math.ceil(min_share * len(words)), min(len(words), _MIN_WORDS))
        for words in tokenized_notices
    ]
    tolerances = [
        _POSITION_TOLERANCE if min_matches < len(words) else 0
        for words, min_matches in zip(tokenized_notices, min_match_counts)
    ]

    with_votes = tokenized_docs.withColumn(
        "votes",
        _alignment_votes(rare_word_postings(tokenized_notices, min_match_counts, idf)),
    )
    candidates = F.flatten(
        F.transform(
            "votes",
            lambda vote, at: _candidate_alignment(
                vote, at, F.lit(tolerances)[vote["notice"]]
            ),
        )
    )
    templates = F.array(
        *[
            _notice_template(*args, idf)
            for args in zip(notices, min_match_counts, tolerances)
        ]
    )
    verified = F.transform(
        candidates,
        lambda candidate: _verify_alignment(candidate, templates[candidate["notice"]]),
    )
    with_alignments = with_votes.withColumn("fits", F.array_compact(verified))
    best_alignments = F.sort_array(F.filter("fits", _is_best_alignment))
    matches = F.transform(
        best_alignments,
        lambda fit: F.struct(*[fit[name].alias(name) for name in _MATCH_FIELDS]),
    )
    n_words = F.size("words").cast("long")
    return with_pushdown_barrier(
        with_alignments.select(
            "doc_id", n_words.alias("n_words"), matches.alias("matches")
        )
    )


def rare_word_postings(
    tokenized_notices: Sequence[Sequence[str]],
    min_match_counts: Sequence[int],
    idf: Mapping[str, float],
) -> dict[str, list[tuple[int, int]]]:
    """Build an inverted index from each notice's rarest words to their (notice index, word offset) postings."""
    postings = defaultdict(list)
    for notice_index, (words, min_matches) in enumerate(
        zip(tokenized_notices, min_match_counts)
    ):
        rarest_first = sorted(
            enumerate(words), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
        )
        for offset, word in rarest_first[: len(words) - min_matches + 2]:
            postings[word].append((notice_index, offset))
    return postings


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_TO_LOWER))


def _lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only. ``lower`` is much faster than ``translate``, but is only safe on ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _word_array(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _inverse_document_frequencies(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    # Add an empty-string sentinel to every document to get the total document count from the same aggregation.
    doc_terms = F.array_append(F.array_intersect("words", _word_array(vocabulary)), "")
    doc_freqs = dict(
        tokenized_docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _alignment_votes(postings: Mapping[str, Sequence[tuple[int, int]]]) -> Column:
    """Return sorted (notice, start) votes, one per posting of each indexed word in a document."""
    postings_sql = ", ".join(
        f"array({', '.join(f'array{posting}' for posting in posting_list)})"
        for posting_list in postings.values()
    )
    index = F.map_from_arrays(
        _word_array(list(postings)), F.expr(f"array({postings_sql})")
    )
    positions = F.array_compact(
        F.transform(
            "words", lambda word, position: F.when(word.isin(*postings), position)
        )
    )

    def get_votes(position: Column) -> Column:
        word_postings = index[F.col("words")[position]]
        return F.transform(
            word_postings,
            lambda posting: F.struct(
                posting[0].alias("notice"), (position - posting[1]).alias("start")
            ),
        )

    return F.sort_array(F.flatten(F.transform(positions, get_votes)))


def _candidate_alignment(vote: Column, at: Column, tolerance: Column) -> Column:
    """Return the (notice, start) candidates for which this is the second vote within ``tolerance``.

    Emitting a candidate only on its second vote avoids duplicates.
    """

    def get_max_start(lag: int) -> Column:
        previous_vote = F.get("votes", at - lag)
        return F.when(
            previous_vote["notice"] == vote["notice"],
            previous_vote["start"] + tolerance,
        )

    first = F.greatest(vote["start"] - tolerance, get_max_start(2) + 1)
    last = get_max_start(1)
    starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
    return F.transform(
        starts,
        lambda start: F.struct(vote["notice"].alias("notice"), start.alias("start")),
    )


def _notice_template(
    notice: Notice, min_matches: int, tolerance: int, idf: Mapping[str, float]
) -> Column:
    words = _words(notice.text)
    total_idf = sum(idf[word] for word in words)
    phrases = [f" {' '.join(_words(phrase))} " for phrase in notice.key_phrases]
    return F.struct(
        F.lit(notice.label).alias("label"),
        _word_array(words).alias("words"),
        _word_array([repr(idf[word] / total_idf) for word in words])
        .cast("array<double>")
        .alias("weights"),
        F.lit(len(words) - min_matches).alias("spare"),
        F.lit(tolerance).alias("slack"),
        F.lit(phrases).cast("array<string>").alias("phrases"),
    )


def _verify_alignment(candidate: Column, template: Column) -> Column:
    """Score a candidate alignment, or return null if it has too many mismatches or lacks a key phrase."""
    start = candidate["start"]
    notice_words = template["words"]
    tolerance = template["slack"]

    def has_nearby_match(at: Column) -> Column:
        positions = F.sequence(start + at - tolerance, start + at + tolerance)
        return F.exists(
            positions,
            lambda position: F.get("words", position).eqNullSafe(notice_words[at]),
        )

    unmatched_weights = F.filter(
        template["weights"], lambda _, at: ~has_nearby_match(at)
    )
    n_inexact = F.size(
        F.filter(
            notice_words, lambda word, at: ~F.get("words", start + at).eqNullSafe(word)
        )
    )
    window_words = F.slice(
        "words",
        F.greatest(start - _POSITION_TOLERANCE, F.lit(0)) + 1,
        F.size(notice_words) + 2 * _POSITION_TOLERANCE,
    )
    window_text = F.concat_ws(" ", F.lit(""), window_words, F.lit(""))
    score = F.round(
        F.aggregate(unmatched_weights, F.lit(1.0), lambda acc, weight: acc - weight), 6
    )
    match_fields = [
        start.cast("long").alias("start"),
        candidate["notice"].alias("notice"),
        template["label"].alias("label"),
    ]
    is_valid = (F.size(unmatched_weights) <= template["spare"]) & F.forall(
        template["phrases"], lambda phrase: window_text.contains(phrase)
    )
    return F.when(
        is_valid,
        F.struct(
            *match_fields,
            score.alias("score"),
            (n_inexact - template["spare"]).alias("shortfall"),
        ),
    )


def _is_best_alignment(fit: Column, at: Column) -> Column:
    """Check whether an alignment has enough exact word matches, or outranks nearby alignments of the same notice."""

    def sort_key(alignment: Column) -> Column:
        return F.array(alignment["shortfall"], alignment["start"])

    def is_better(other: Column) -> Column:
        is_nearby = (other["notice"] == fit["notice"]) & (
            F.abs(other["start"] - fit["start"]) <= 2 * _POSITION_TOLERANCE
        )
        return is_nearby & (sort_key(other) < sort_key(fit))

    neighbours = F.slice(
        "fits",
        F.greatest(at - 2 * _POSITION_TOLERANCE, F.lit(0)) + 1,
        4 * _POSITION_TOLERANCE + 1,
    )
    return (fit["shortfall"] <= 0) | ~F.exists(neighbours, is_better)
