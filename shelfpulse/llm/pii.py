"""Finding and redacting personal data, in SQL expressions and without a shuffle.

A regular expression proposes a span, a validator confirms it, and the words around it move its score.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import (
    select_id_and_text,
    let,
    unwrap_documents,
    sanitized_text,
    wrap_documents,
)

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
CONTEXT_CHARS = 40

# Every span has a digit or an at sign, so one quick search spares other texts all the patterns.
PREFILTER_PATTERN = "[0-9@]"
UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def make_digit_count_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    """A validator for the number of digits."""
    return lambda match: F.length(_extract_digits(match)).between(fewest, most)


def passes_luhn(match: Column) -> Column:
    """Whether there are 14 to 19 digits with the Luhn checksum of a payment card."""

    def term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(
        make_digit_count_validator(14, 19)(match), checksum % 10 == 0
    ).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Whether an international bank account number has at least 15 characters and the right check digits."""

    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return (F.length(compact) >= 15) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1
    )


def has_byte_parts(match: Column) -> Column:
    """Whether every number between the dots is at most 255."""
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data, whose matches must hold a ``SPAN_MARK``.

    A match of ``pattern`` that ``confirm`` accepts has the given ``score``. It gains if one of the space-separated
    ``cues`` is near, and loses for one of the ``counter_cues``. A kind that scores below the threshold needs a cue.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    cues: str = ""
    counter_cues: str = ""


CARD_CONTEXT_WORDS = "card visa mastercard amex credit debit karte carte tarjeta"
PHONE_CONTEXT_WORDS = "phone tel telephone mobile call fax telefon téléphone teléfono"
NUMBER_NEGATIVE_CONTEXT_WORDS = "order invoice serial tracking isbn sku"

# Possessive quantifiers and look-behinds find what the plain patterns would, but in linear time and without recursion.
# These four kinds score high enough to stay whatever their context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        cues="email mail contact courriel correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        has_byte_parts,
        "ip host server client",
        "version release section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        passes_luhn,
        CARD_CONTEXT_WORDS,
        NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        make_digit_count_validator(10, 15),
        PHONE_CONTEXT_WORDS,
        NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    # Where other digits follow a card or phone number, the greedy patterns above run on and fail their validators.
    Recognizer(
        "card_number",
        r"(?<![0-9A-Za-z])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9A-Za-z])",
        0.6,
        passes_luhn,
        CARD_CONTEXT_WORDS,
        NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone_number",
        r"(?:\+[0-9]{1,3}\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        0.6,
        make_digit_count_validator(10, 13),
        PHONE_CONTEXT_WORDS,
        NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9A-Za-z+.-])[0-9]{2,5}(?:[\x20./-][0-9]{2,8}){1,4}(?![0-9])",
        0.3,
        make_digit_count_validator(9, 11),
        PHONE_CONTEXT_WORDS,
        NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
        0.8,
        passes_mod_97,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        _is_valid_ssn,
        "ssn social taxpayer",
    ),
    Recognizer(
        "secret",
        r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{20,}+",
        0.3,
        _has_letters_and_digits,
        "token secret key apikey password bearer credential",
        "commit checksum digest",
    ),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of a non-empty array of non-negative numbers, in a logarithmic number of sweeps."""

    def sweep(totals: Column, doubling: Column) -> Column:
        reach = F.pow(F.lit(2), doubling).cast("int")
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - reach), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, sweep
    )


def _slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    # Unlike UTF-8, UTF-32 is cut without a scan from its start. Its decoder takes off one byte order mark.
    cut = F.substring(code_points, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(UTF32_BOM), cut), "UTF-32")


def _extract_context(code_points: Column, start: Column, end: Column) -> Column:
    """The ``CONTEXT_CHARS`` characters on either side of a span, whatever other matches lie in them."""
    before = _slice_code_points(
        code_points, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
    )
    return F.concat_ws(
        " ", before, _slice_code_points(code_points, end, end + CONTEXT_CHARS)
    )


def _score_match(recognizer: Recognizer, match: Column, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for cues, change in (
        (recognizer.cues, CONTEXT_BONUS),
        (recognizer.counter_cues, -NEGATIVE_CONTEXT_PENALTY),
    ):
        if cues:
            any_cue = "|".join(rf"\Q{cue}\E" for cue in cues.split())
            score += F.when(
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{any_cue})(?!\p{{L}})"), change
            ).otherwise(0.0)
    confirmed = recognizer.confirm(match) if recognizer.confirm else F.lit(True)
    return F.when(confirmed, F.round(F.least(score, F.lit(1.0)), 6))


def _find_candidate_spans(
    text: Column, code_points: Column, rank: int, recognizer: Recognizer
) -> Column:
    """One kind's matches, or null. The gaps between them give their positions in ``code_points``, the UTF-32 text."""

    def describe(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            F.transform(
                matches, lambda match, at: F.length(gaps[at]) + F.length(match)
            ),
            operator.add,
        )

        def span(end: Column, at: Column) -> Column:
            start = end - F.length(matches[at])
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(
                    recognizer, matches[at], _extract_context(code_points, start, end)
                ).alias("score"),
                F.lit(recognizer in CORE_RECOGNIZERS).alias("is_core"),
            )

        return F.transform(ends, span)

    def locate(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern), lambda gaps: describe(matches, gaps)
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate)


def _max_preceding_ends(spans: Column) -> Column:
    """For each of the sorted spans, and then for the end of the text, how far the spans before it reach."""
    return _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """A text's confirmed spans (``kind``, ``start``, ``end``, ``score``), by start and then as the kinds are listed.

    Positions count code points from 0, the end exclusive. Each kind's matches are leftmost and do not overlap; one that
    fails is not tried again in shorter form. A span that earlier ones cover is left out, unless it is of a core kind.
    """

    def confirmed(whole: Column) -> Column:
        def proposed(code_points: Column) -> Column:
            by_kind = (
                _find_candidate_spans(whole, code_points, rank, recognizer)
                for rank, recognizer in enumerate(recognizers)
            )
            return F.flatten(F.array_compact(F.array(*by_kind)))

        proposals = F.when(
            whole.rlike(PREFILTER_PATTERN), let(F.encode(whole, "UTF-32"), proposed)
        ).otherwise(F.array())
        return F.sort_array(
            F.filter(proposals, lambda span: span["score"] >= min_score)
        )

    def telling(spans: Column) -> Column:
        return let(
            _max_preceding_ends(spans),
            lambda covered: F.filter(
                spans, lambda span, at: span["is_core"] | (span["end"] > covered[at])
            ),
        )

    return F.transform(
        let(let(text, confirmed), telling),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def assemble(code_points: Column, covered: Column) -> Column:
        between = functools.partial(_slice_code_points, code_points)

        def up_to(span: Column, at: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= covered[at],
                F.concat(between(covered[at], span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, up_to),
            between(F.element_at(covered, -1), F.length(text)),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda code_points: let(
            _max_preceding_ends(spans), lambda covered: assemble(code_points, covered)
        ),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """For every row, ``doc_id`` and its :func:`personal_spans` as ``spans``; none for a null or empty text."""
    return select_id_and_text(docs).select(
        "doc_id", detect_pii_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """All rows and columns of ``docs``, with each span replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one placeholder, named after the first. A text without spans, or null, stays as it is.
    """
    text = F.col("text")
    redacted = let(
        detect_pii_spans(text, recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            F.col("doc.text")
        ),
    )
    return unwrap_documents(wrap_documents(docs, text=sanitized_text()), redacted)
