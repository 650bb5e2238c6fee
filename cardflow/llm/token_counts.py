"""Exact token counts using a pretrained tokenizer. Token IDs never leave the Python worker."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from cardflow.llm.frames import balanced_slices, with_text_metrics

PIECE_CHARACTERS = 512
ENCODER_BATCH_BYTES = 128 << 10

# Characters that no normaliser merges with a neighbour or maps to whitespace: digits, and Latin,
# Greek, Cyrillic, Hebrew, Arabic, Devanagari, kana, Han and Hangul letters.
_PLAIN = (
    r"[0-9A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0391-\u03A1\u03A3-\u03CE\u0400-\u045F"
    r"\u05D0-\u05EA\u0621-\u064A\u0905-\u0939\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]"
)
# Matches the last character of a word and the whitespace or punctuation after it.
_WORD_END = re.compile(rf'{_PLAIN}[\t\n\r ",.;、。，]')


class SentencePieceEncoder:
    """An encoder backed by a SentencePiece `.model` file."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        vocab = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._neighbours = {pair for token in vocab for pair in pairwise(token)}

    def separates(self, char: str, delimiter: str) -> bool:
        """Return whether no vocabulary token contains the character pair after normalisation."""
        word = self._model.normalize(char)
        probe = self._model.normalize(char + delimiter + char)
        return probe[:-2] == word and tuple(probe[-3:-1]) not in self._neighbours

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]


class JsonEncoder:
    """An encoder backed by a Hugging Face `tokenizers` `.json` file."""

    adds_leading_space = False

    def __init__(self, content: bytes) -> None:
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = json.loads(content).get("added_tokens", [])
        self._added = [token["content"].lower() for token in added_tokens]

    def separates(self, char: str, delimiter: str) -> bool:
        """Return whether the pre-tokenizer splits the pair where no added token spans or ends."""
        words = self._words(char)
        in_added = any(
            char.lower() + delimiter in token + delimiter for token in self._added
        )
        return (
            not in_added and self._words(char + delimiter + char)[: len(words)] == words
        )

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [
            len(ids)
            for ids in self._model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _words(self, text: str) -> list[str]:
        normalizer = self._model.normalizer
        splitter = self._model.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )


_ENCODERS = {".model": SentencePieceEncoder, ".json": JsonEncoder}


class TokenCounter:
    """Counts tokens without truncating, padding or adding special tokens such as BOS and EOS.

    The vocabulary is read on the driver and serialised with the tasks, so executors do not need a
    copy of the file.
    """

    def __init__(self, path: str, piece_characters: int = PIECE_CHARACTERS) -> None:
        file = Path(path)
        if file.suffix not in _ENCODERS:
            raise ValueError(f"a tokenizer file ends in .model or .json, unlike {path}")
        self._load = _ENCODERS[file.suffix]
        self._content = file.read_bytes()
        self._piece_characters = piece_characters

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text by summing over its chunks and subtracting the overlaps.

        Chunks are encoded in batches balanced by byte size.
        """
        chunked = [list(self.pieces(text)) for text in texts.to_pylist()]
        chunks = [chunk for group in chunked for chunk in group]
        sizes = np.array([len(chunk.encode()) for chunk in chunks], np.int64)
        lengths = np.zeros(len(chunks), np.int64)
        for batch in balanced_slices(sizes, ENCODER_BATCH_BYTES):
            lengths[batch] = self._encoder.lengths(chunks[batch])
        counts = np.array([len(group) for group in chunked], np.int64)
        overlaps = [
            sum(self._tokens_of(chunk[0]) for chunk in group[1:]) for group in chunked
        ]
        return np.add.reduceat(lengths, np.cumsum(counts) - counts) - np.array(
            overlaps, np.int64
        )

    def pieces(self, text: str) -> Iterator[str]:
        """Split a long text into chunks at boundaries that no token can span, if there are any.

        Consecutive chunks overlap by one character, so any start-of-text handling by the tokenizer,
        such as adding or stripping a space, affects only that character.
        """
        start, position = 0, self._piece_characters
        while word_end := _WORD_END.search(text, position):
            position = word_end.end()
            if self._separates(*word_end[0]):
                yield text[start : word_end.start() + 1]
                start = word_end.start()
                position = word_end.start() + self._piece_characters
        yield text[start:]

    @cached_property
    def _separates(self) -> Callable[[str, str], bool]:
        return cache(self._encoder.separates)

    @cached_property
    def _tokens_of(self) -> Callable[[str], int]:
        encoder = self._encoder
        return cache(lambda char: encoder.lengths([char])[0])

    @cached_property
    def _encoder(self) -> SentencePieceEncoder | JsonEncoder:
        # Default to a single thread because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load(self._content)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens` for the full text, or 0 if it is null or empty. Requires no shuffle."""
    counter = TokenCounter(tokenizer_path)
    return with_text_metrics(
        docs, "text", lambda texts: [counter.count(texts)], "n_tokens bigint"
    )
