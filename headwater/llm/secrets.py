"""Secrets in texts: assigned credentials, access keys, hex keys and other high-entropy strings.

Three kinds have fixed forms: ``assign`` (a credential name with a value), ``access`` (access key
ids) and ``hex`` (long hexadecimal runs). ``entropy`` finds the rest: a window slides over every
long token with a digit, its Shannon entropy is kept up to date from the counts of the character
that enters and the one that leaves, and a token counts if a window reaches the limit of its
character class. Names and values joined by ``=``, and runs of letters and digits between other
characters, are measured on their own. Values of well-known harmless forms are left out of
``entropy``, never out of the fixed forms.

Everything is a column expression, so texts are read once and nothing is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.llm.spans import as_text, kinds_in_order, let, located

BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_TOKEN_CHARS = "A-Za-z0-9+/=_-"

WINDOW = 24
# For tokens that are shorter than the window.
SHORT_WINDOW = 16
# Least entropy in bits per character for each window, by the characters a token is made of:
# hexadecimal ones, letters of one case with digits, or both cases. About 19 of 20 random keys reach
# it. Joined words mostly stay below, but less clearly in the short window.
HEX_BITS = {WINDOW: 3.0, SHORT_WINDOW: 2.8}
ONE_CASE_BITS = {WINDOW: 3.65, SHORT_WINDOW: 3.3}
MIXED_BITS = {WINDOW: 3.85, SHORT_WINDOW: 3.5}
# Harmless values: UUIDs and placeholders.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|example|placeholder|sample|dummy|0123456789|abcdefgh"
)
# Digests that name their algorithm.
_DIGEST = "(?i)(?:^|=)sha(?:1|256|384|512)[-=]"


def window_entropy(token: Column, width: Column) -> Column:
    """The highest Shannon entropy (bits per character) of any ``width`` characters in a row.

    0 for tokens shorter than ``width``, which is at most ``WINDOW``.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    count = lambda window, char: F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def enter(state: Column, char: Column) -> Column:
        n = count(state["window"], char)
        return F.struct(
            F.concat(state["window"], char).alias("window"),
            (state["weight"] + F.get(weights, n + 1) - F.get(weights, n)).alias("weight"),
            state["best"].alias("best"),
        )

    def leave(state: Column) -> Column:
        # Runs on windows of width + 1 characters: the first one leaves.
        n = count(state["window"], F.substring(state["window"], 1, 1))
        return F.struct(
            F.substring(state["window"], F.lit(2), width).alias("window"),
            (state["weight"] - F.get(weights, n) + F.get(weights, n - 1)).alias("weight"),
            state["best"].alias("best"),
        )

    def measure(state: Column) -> Column:
        bits = F.log2(width) - state["weight"] / width
        return F.struct(
            state["window"].alias("window"),
            state["weight"].alias("weight"),
            F.when(F.length(state["window"]) == width, F.greatest(state["best"], bits))
            .otherwise(state["best"])
            .alias("best"),
        )

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("best"))
    slide = lambda state, char: let(
        enter(state, char), lambda s: let(F.when(F.length(s["window"]) > width, leave(s)).otherwise(s), measure)
    )
    return F.aggregate(F.split(token, ""), start, slide, lambda s: s["best"])


def secret_spans(text: Column) -> dict[str, Column]:
    """For every kind, the array of ``start, end, found`` in ``text``."""
    assigned = located(text, _ASSIGN + "[A-Za-z0-9+/_.=-]+")
    long_token = rf"(?<![{_TOKEN_CHARS}])(?=[A-Za-z+/=_-]*+[0-9])[{_TOKEN_CHARS}]{{{SHORT_WINDOW},}}"

    def random_looking(run: Column) -> Column:
        is_hex = run.rlike("^[0-9a-fA-F]+$") & run.rlike("[A-Za-z]")
        one_case = run.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$") & run.rlike("[0-9]") & run.rlike("[A-Za-z]")
        mixed = run.rlike("[a-z]") & run.rlike("[A-Z]")

        long = F.length(run) >= WINDOW
        limit = lambda bits: F.when(long, bits[WINDOW]).otherwise(bits[SHORT_WINDOW])
        least = F.when(is_hex, limit(HEX_BITS)).when(one_case, limit(ONE_CASE_BITS)).when(mixed, limit(MIXED_BITS))
        width = F.when(long, WINDOW).otherwise(SHORT_WINDOW)
        # Conditions keep the costly measure off runs that the cheap tests settle.
        return F.when(
            F.length(run) >= SHORT_WINDOW,
            let(least, lambda bits: F.when(bits.isNotNull(), let(width, lambda w: window_entropy(run, w)) >= bits)),
        )

    def holds_secret(token: Column) -> Column:
        runs = lambda part: F.regexp_extract_all(part, F.lit(f"[A-Za-z0-9]{{{SHORT_WINDOW},}}"), F.lit(0))
        in_part = lambda part: F.when(
            ~part.rlike(ALLOWED), F.exists(F.array_union(F.array(part), runs(part)), random_looking)
        )
        return F.when(~token.rlike(_DIGEST), F.exists(F.split(token, "="), in_part))

    return {
        "assign": F.filter(assigned, lambda s: F.length(F.regexp_replace(s["found"], "^" + _ASSIGN, "")) >= 6),
        "access": F.when(text.contains("AKIA"), located(text, "AKIA[A-Z0-9]{16,}")),
        "hex": located(text, "[0-9a-f]{24,}"),
        "entropy": F.filter(located(text, long_token), lambda s: holds_secret(s["found"])),
    }


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's secrets: its key, and one array of spans per kind.

    One row per input row, repeated rows and null keys included. A null or empty text has empty
    arrays. Places count code points, ends are exclusive, and kinds may overlap one another.
    """
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    found = {kind: F.coalesce(spans, none).alias(kind) for kind, spans in secret_spans(F.col(text)).items()}
    return documents.select(F.col(key), *found.values())


def secrets_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of secrets of each fixed form, a digest of their places, and all spans."""
    found = find_secrets(documents, key, text)
    base = as_text(kinds_in_order({kind: F.col(kind) for kind in BASE_KINDS}))
    every = as_text(kinds_in_order({kind: F.col(kind) for kind in (*BASE_KINDS, "entropy")}))
    return found.select(
        F.col(key),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        every.alias("spans"),
        F.size("entropy").cast("long").alias("n_entropy"),
    )
