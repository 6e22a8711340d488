"""Fill-in-the-middle samples: texts whose blocks change places, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix.  ``psm`` order asks for the middle after prefix and suffix, ``spm``
order puts the suffix first.  A sentinel in front of each block tells them apart, so the text can be restored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import map_slices, text_function
from clicktally.llm.words import string_buffers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Of 100 texts, how many stay as they are, and how many of the others put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


def swap_blocks(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:cut`` and ``cut:end`` in place: reverse each, then both together."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def to_form(text: bytearray, first: int, second: int, form: str) -> None:
    """Turn a text that is cut at two byte positions into ``psm`` or ``spm`` form, in place."""
    text[second:second] = SUFFIX
    text[first:first] = MIDDLE
    text[0:0] = PREFIX
    suffix = second + len(PREFIX) + len(MIDDLE)
    swap_blocks(text, first + len(PREFIX) if form == "psm" else 0, suffix, len(text))


def from_form(text: bytearray, form: str) -> None:
    """Undo ``to_form`` in place."""
    if form == "psm":
        swap_blocks(text, text.index(SUFFIX), text.index(MIDDLE), len(text))
    else:
        swap_blocks(text, 0, text.index(PREFIX), len(text))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(sentinel)
        del text[at:at + len(sentinel)]


def token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the tokens of UTF-8 texts start: each run of ASCII letters is one, and so is any other character."""
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = True
    return np.flatnonzero(starts)


def _draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)))


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Cut each row's whole ``text`` at two random tokens and put its blocks in an order to learn from.

    Returns ``doc_id``, the number of tokens ``n``, the ``form`` (``plain``, ``psm`` or ``spm``), the code points in
    prefix and middle (null if plain) and the rearranged ``text``; other columns are left out.  The cuts and the form
    follow from ``seed`` and ``doc_id``, so repeated rows and reruns agree; a null id is one of its own.  Null texts
    count as empty.  Empty texts, and texts that already hold a sentinel, stay plain.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = string_buffers(batch.column("text"))
        draws = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
        starts = token_starts(data, offsets)
        first = np.searchsorted(starts, offsets)
        n = np.diff(first)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        # The cut after the last token is the end of the text.
        at = np.append(starts, len(data))[first[:-1, None] + cuts]
        at = np.where(cuts == n[:, None], offsets[1:, None], at) - offsets[:-1, None]
        forms, chars, texts = [], [], []
        for i, (a, b) in enumerate(at.tolist()):
            text = bytearray(data[offsets[i]:offsets[i + 1]])
            plain = not text or draws[i, 2] % 100 >= 100 - PLAIN_PERCENT or any(s in text for s in (PREFIX, SUFFIX, MIDDLE))
            form = "plain" if plain else "spm" if draws[i, 3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
            chars.append((None, None) if plain else (len(text[:a].decode("utf-8", "replace")), len(text[a:b].decode("utf-8", "replace"))))
            if not plain:
                to_form(text, a, b, form)
            forms.append(form)
            texts.append(bytes(text))
        prefix, middle = zip(*chars)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(forms), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return map_slices(docs.select("doc_id", "text", _draws(F.col("doc_id"), seed).alias("draws")), run,
                      f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def restore(text: pa.Array, form: pa.Array) -> pa.Array:
    """The original texts, from rearranged ones and their forms."""
    texts = []
    for value, kind in zip(text.cast(pa.binary()).to_pylist(), form.to_pylist()):
        if value is not None and kind != "plain":
            value = bytearray(value)
            from_form(value, kind)
            value = bytes(value)
        texts.append(value)
    return pa.array(texts, pa.binary()).cast(pa.string())


def restored(text: str = "text", form: str = "form") -> Column:
    """Column with the original texts of the rows that ``rearrange`` returned."""
    return text_function(restore, "string")(text, form)
