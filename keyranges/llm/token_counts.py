"""Token counts of the sections of documents, from one encoding of the whole text.

A section encoded by itself would give other tokens than the whole text does.
So the whole text is encoded once, every token's place is worked out from the
lengths of the tokens before it, and the tokens are joined to the sections by
their intervals. A token that crosses from one section to the next is counted
once, by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import WHITE_SPACE
from keyranges.llm.tokens import chunks, utf8_bytes

#: Splits text before byte pairs are merged, as the vocabularies' authors publish it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: A crossing token counts for the section of its first byte, or of most of its bytes (the first of equals).
RULES = ("first", "most")

#: The pattern's look-ahead overflows the stack on longer runs of white space.
MAX_RUN = 100_000
_LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{{MAX_RUN},}}")

_encodings: dict[bytes, tuple[Encoder, np.ndarray]] = {}


class Encoder:
    """Encodes texts; each long run of white space is handed over as the one piece that the pattern makes of it."""

    def __init__(self, ranks: dict[bytes, int]):
        self._texts = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._runs = tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < MAX_RUN:
            return self._texts.encode_ordinary(text)
        out, at = [], 0
        for run in _LONG_RUN.finditer(text):
            # The last character belongs to what follows the run.
            end = run.end() - (run.end() < len(text))
            out += self._texts.encode_ordinary(text[at:run.start()]) + self._runs.encode_ordinary(text[run.start():end])
            at = end
        return out + self._texts.encode_ordinary(text[at:])


def _encoding(ranks: bytes) -> tuple[Encoder, np.ndarray]:
    """The encoder of a rank file's content and the byte length of each token; made once per process."""
    if ranks not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        length = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            length[rank] = len(token)
        _encodings[ranks] = Encoder(table), length
    return _encodings[ranks]


def attribute(token_ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; sections lie between ``bounds`` and tokens between ``token_ends``."""
    starts = np.concatenate([[0], token_ends[:-1]])
    section = np.searchsorted(bounds, starts, "right") - 1
    if rule == "most":
        last = np.searchsorted(bounds, token_ends, "left") - 1
        for t in np.flatnonzero(last > section):
            own = np.arange(section[t], last[t] + 1)
            part = np.minimum(bounds[own + 1], token_ends[t]) - np.maximum(bounds[own], starts[t])
            section[t] = own[part.argmax()]
    return np.bincount(section, minlength=len(bounds) - 1)


def section_token_counts(docs: DataFrame, vocabulary: str | None = None, rule: str = "first",
                         separator: str = "\n") -> DataFrame:
    """Tokens of each row's text and of its sections: doc_id, n_tokens, sections.

    A section ends behind each ``separator`` (one ASCII character) and has
    start_byte, end_byte and n_tokens; the sections' counts add up to n_tokens.
    ``vocabulary`` is the path of a rank file on the machine that starts the job,
    by default the 50k file in the folder that TOKENIZER_DIR names. Null and
    empty texts have no tokens and no sections; repeated rows are counted each;
    an empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    mark = ord(separator)

    def mapped(batches):
        encoding, length = _encoding(shared.value)
        for batch in batches:
            for at, texts in chunks(batch.column(1), 1 << 20):
                data, limits = utf8_bytes(texts)
                tokens = [encoding.encode(t) for t in texts.to_pylist()]
                n_tokens = np.array([len(t) for t in tokens])
                # Tokens spell out the bytes exactly, so places run on from text to text.
                ends = np.cumsum(length[np.concatenate([np.array(t, np.int64) for t in tokens])])
                bounds = np.unique(np.concatenate([limits, np.flatnonzero(data == mark) + 1]))
                counts = attribute(ends, bounds, rule) if len(ends) else np.zeros(0, np.int64)
                first = np.searchsorted(bounds, limits)
                base = np.repeat(limits[:-1], np.diff(first))
                parts = pa.StructArray.from_arrays(
                    [pa.array(bounds[:-1] - base), pa.array(bounds[1:] - base), pa.array(counts.astype(np.int64))],
                    ["start_byte", "end_byte", "n_tokens"])
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(n_tokens),
                                       pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), parts)],
                                      ["doc_id", "n_tokens", "sections"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        mapped, "doc_id long, n_tokens long, sections array<struct<start_byte:long,end_byte:long,n_tokens:long>>")
