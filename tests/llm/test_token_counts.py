"""Test chunked token counts against the tokenizer libraries' counts for the full text."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from cardflow.llm import queries
from cardflow.llm.frames import slices_by_bytes
from cardflow.llm.token_counts import TokenCounter, with_token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, create_df, random_words

TOKENIZERS = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return [len(tokenizer.encode(text)) for text in texts]
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_at_every_safe_boundary_preserves_counts(name):
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "the",
        "A",
        "'s",
        "▁",
        "é",
        "漢",
        "🙂",
        "12",
        ".",
        "<s>",
    ]
    parts += ["<|endoftext|>", "\u0301", "\xa0", "ing"]
    parts += ["İ", "ŉ", "ΟΣ", "да", "\u05d0", "\u0644", "क", "の", "한"]
    parts += ["\t", '"', ",", ";", "、", "。", "，", "\u0338", "\u11a8"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=n % 120)) for n in range(6000)]
    counter = TokenCounter(get_tokenizer_path(name), piece_characters=1)
    assert len(list(counter.pieces("one été два τρία 漢字 한글"))) == 6
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        name, texts
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "unit", ["1024 ", "word\n", "3.14,", '{"key":"value"}', "漢字の文章。"]
)
def test_splits_text_without_spaces_between_letters(name, unit):
    text = unit * 2000
    counter = TokenCounter(get_tokenizer_path(name), piece_characters=100)
    assert max(map(len, counter.pieces(text))) <= 100 + len(unit)
    assert counter.count(pa.array([text])).tolist() == reference_token_counts(
        name, [text]
    )


def test_does_not_split_inside_or_directly_after_added_token(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(
        ["New York", "1,5", tokenizers.AddedToken("stop", rstrip=True)]
    )
    tokenizer.save(path := str(tmp_path / "extended.json"))
    text = "in New York, 1,5 miles on, stop  here. " * 20
    counter = TokenCounter(path, 1)
    assert len(list(counter.pieces(text))) > 20
    assert counter.count(pa.array([text])).tolist() == [len(tokenizer.encode(text))]


def test_token_counts_query_matches_reference(spark, sample_rows, folder_of):
    rows = sample_rows("documents", "doc_id", "text") + EDGE_CASE_ROWS
    rows += [(-1, " ".join(random_words(1, 200_000))), (-2, "漢" * 50_000)]
    rows += [(-3, " ".join(["a"] * 4096)), (-4, " ".join(["a"] * 4097))]
    counts = reference_token_counts(
        queries.TOKENIZER_FILE, [text or "" for _, text in rows]
    )
    expected = [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for (doc_id, text), count in zip(rows, counts, strict=True)
    ]
    assert as_multiset(
        queries.token_counts(spark, folder_of(documents=rows)).collect()
    ) == as_multiset(expected)


def test_overwrites_existing_token_count_column(spark):
    docs_df = create_df(spark, [(1, "the cat")]).withColumns(
        {"N_Tokens": lit("x"), "a.b": lit(7)}
    )
    result_df = with_token_counts(docs_df, get_tokenizer_path("byte_bpe_50k.json"))
    assert result_df.first().asDict() == {
        "doc_id": 1,
        "text": "the cat",
        "n_tokens": 2,
        "a.b": 7,
    }


def test_batches_are_balanced_by_byte_size():
    texts = pa.array(["x" * 99] * 10 + ["x" * 9] * 100)
    assert [len(texts[batch_slice]) for batch_slice in slices_by_bytes(texts, 500)] == [
        5,
        5,
        50,
        50,
    ]


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs_df = spark.sql("SELECT string(X'61FF') AS text")
    result_df = with_token_counts(docs_df, get_tokenizer_path("byte_bpe_50k.json"))
    assert [result_df.first().n_tokens] == reference_token_counts(
        "byte_bpe_50k.json", ["a\ufffd"]
    )
