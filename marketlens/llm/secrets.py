"""Credentials in texts, by known forms and by strings that a tokenizer finds hard to shorten.

Known forms are values given to a name such as ``password``, access keys and long runs of
hexadecimal digits. Beyond them, a random string shows itself by its tokens: a vocabulary
learnt from prose spends about one token on four characters of a word, but one on less
than two of a random string. Strings that are random by nature and no secret are left
out first: digests of the usual lengths, UUIDs, and identifiers made of words and numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tokens import TokenIds

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
CHARACTERS_PER_TOKEN = 2.0
SLICE = 4096

ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

LONG_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
DIGEST = re.compile(r"[0-9A-F]+|[0-9a-f]+")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: A part of an identifier: a number, or a word of one case or with a capital first.
PLAIN_PART = re.compile(r"[0-9]*|[A-Za-z][a-z]*|[A-Z]+", re.ASCII)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every credential of a known form."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def is_known_identifier(string: str) -> bool:
    """Whether a string is a digest, a UUID or made of plain words and numbers."""
    if (len(string) in DIGEST_LENGTHS and DIGEST.fullmatch(string)) or UUID.fullmatch(string):
        return True
    return all(PLAIN_PART.fullmatch(part) for part in re.split(r"[/_+=-]+", string))


def random_strings(text: str, taken: list[tuple[int, int, int]], encoder: TokenIds, ratio: float) -> list[tuple[int, int, int]]:
    """Strings of at most ``ratio`` characters a token that don't overlap those in ``taken``."""
    found, at = [], 0
    for m in LONG_STRING.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        if any(s < end and e > start for s, _, e in taken[at:at + 4]) or is_known_identifier(m[0]):
            continue
        if end - start <= ratio * sum(len(encoder.encode(text[i:min(i + SLICE, end)])) for i in range(start, end, SLICE)):
            found.append((start, 3, end))
    return found


def find_secrets(docs: DataFrame, vocabulary: bytes, ratio: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs``, from the whole of its ``text``.

    ``secrets`` is an array of ``start`` and ``end`` (in code points, end exclusive) and
    ``kind``, ordered by start, then as ``KINDS`` are listed. Within a kind, findings don't
    overlap; an assignment covers the name and the value. ``random`` findings, those of
    token efficiency, don't overlap others. ``vocabulary`` is the content of a rank file.

    NULL and empty texts have no secrets. Repeated rows each give a row; a NULL id stays
    NULL. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(vocabulary.value)
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = known_forms(text)
                found = sorted(known + random_strings(text, known, encoder, ratio))
                out.append([{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(item))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")


def listed(secrets: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
