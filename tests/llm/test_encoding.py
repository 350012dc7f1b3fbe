import os
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.encoding import BytePairs, Encoding, token_count

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer file")

PARTS = ["a", "ing", "th", " ", "  ", "\n", "\t", "\x1f", "\x85", " ", "'s", "'", "É", "é", "ß", "Σ", "12", "?!", ".", ",", "日本", "🙂"]
PARTS += ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "word,", "end."]


@pytest.fixture(scope="module")
def both():
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    with open(PATH, encoding="utf-8") as file:
        return BytePairs(file.read()), library


@settings(max_examples=400, deadline=None)
@given(parts=st.lists(st.sampled_from(PARTS) | st.text(st.characters(max_codepoint=0x24F), max_size=6), max_size=20))
def test_ids_and_decoded_text_match_the_library(both, parts):
    own, library = both
    ids = library.encode("".join(parts), add_special_tokens=False).ids
    found = own.encode("".join(parts))
    assert list(array("I", found)) == ids
    assert own.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_very_long_word(both):
    own, library = both
    text = "abcdefgh" * 2500
    assert list(array("I", own.encode(text))) == library.encode(text, add_special_tokens=False).ids


def test_columns(make_docs):
    words = Encoding(PATH)
    docs = make_docs([(1, "Hello world"), (2, ""), (3, None)])
    rows = docs.withColumn("ids", words.encoded(docs["text"])).withColumn("n", token_count("ids"))
    found = {r.doc_id: (r.n, r.back) for r in rows.withColumn("back", words.decoded("ids")).collect()}
    assert found == {1: (2, "hello</w> world</w>"), 2: (0, ""), 3: (0, "")}
