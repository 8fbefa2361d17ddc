"""Count tokens per section of a document while encoding the document as a whole.

Encoding sections one by one would give other tokens at their edges, and other
totals. Here each text is encoded once; the spans of its tokens and of its
sections are both sorted, so one merge finds where each token begins. A token
that crosses a boundary counts for the section that holds its first byte.

Sections are lines: a section ends after each line break. Defined results for
odd rows: a NULL or empty text has one empty section with no tokens; repeated
rows are counted each; extra columns are ignored. Section counts of a document
add up to its token count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.llm.encoding import TextEncoder

COUNTS = "doc_id bigint, section int, start_char bigint, end_char bigint, n_tokens bigint"


def _sections(text: str | None, encoder: TextEncoder, id_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character boundaries of a text's sections, and the tokens that begin in each."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    breaks = np.flatnonzero(raw == 10) + 1
    edges = np.unique(np.concatenate(([0], breaks, [len(raw)])))
    if len(edges) == 1:
        return np.zeros(2, dtype=np.int64), np.zeros(1, dtype=np.int64)
    sizes = id_bytes[np.frombuffer(encoder.encode(text), dtype="<u4")]
    starts = np.cumsum(sizes) - sizes
    n_tokens = np.diff(np.searchsorted(starts, edges))
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return chars[edges], n_tokens


def section_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``COUNTS`` for each section of each document, with a byte-level tokenizer file."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        id_bytes = encoder.id_bytes()
        for batch in batches:
            found = [_sections(text, encoder, id_bytes) for text in batch["text"]]
            sizes = [len(n) for _, n in found]
            if not found:
                continue
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64").repeat(sizes).to_numpy(),
                "section": np.concatenate([np.arange(n) for n in sizes]),
                "start_char": np.concatenate([edges[:-1] for edges, _ in found]),
                "end_char": np.concatenate([edges[1:] for edges, _ in found]),
                "n_tokens": np.concatenate([n for _, n in found]),
            })

    return docs.select("doc_id", "text").mapInPandas(count, COUNTS)
