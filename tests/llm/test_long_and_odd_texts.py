"""Texts that take long when a step isn't linear, and files that go missing. All texts and credentials are made up."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from salesgrid.llm import language_model, packing, pseudonyms, secrets


def test_ten_thousands_of_secrets_keep_their_places(spark):
    text = "".join(f"note {i} password=abcdef{i}\n" for i in range(30_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first().strong
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"password=\w+", text)]


def test_addresses_near_a_word_of_a_million_letters(spark):
    long = "a" * 1_000_000
    rows = [(1, f"{long} ann@example.com"), (2, f"{long}@ ann@example.com")]
    hidden = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), b"key").collect()}
    assert hidden[1].startswith(f"{long} ") and hidden[2].startswith(f"{long}@ ")
    assert hidden[1][-15:] == hidden[2][-15:] != "ann@example.com"


def test_a_missing_model_file_is_an_error(spark):
    docs = spark.createDataFrame([(i, f"some words {i} and more words") for i in range(20)], "doc_id bigint, text string")
    model = language_model.fit(docs)
    assert language_model.score(docs, model).count() == 20
    missing = language_model.LanguageModel(model.folder + "-elsewhere", model.shards, model.tokens, model.kinds, model.written)
    with pytest.raises(Exception, match="No such file"):
        language_model.score(docs, missing).collect()


def test_packed_ids_are_the_tokenizer_s(spark):
    """Marks of special tokens in a text are text like any other."""
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json")) as f:
        file = f.read()
    texts = ["a <|endoftext|> b", "It's  two\n\nlines, café 12½", "", "x" * 3000]
    model = Tokenizer.from_str(file)
    model.encode_special_tokens = True
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), file).collect()
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, np.uint32) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i])
        assert ids.tolist() == [*model.encode(text, add_special_tokens=False).ids, packing.END_ID]
