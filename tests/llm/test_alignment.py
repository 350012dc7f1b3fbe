import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.alignment import Aligner, TokenAlignment, common_ends, with_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_files = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the tokenizer files")

PARTS = [" ", "  ", "   ", "\n", "\n\n", "\r\n", "\t", ";\r", "\x1f", "\x85", "　", "▁", "the", "ing", "Été", "ß", "日本", "🙂", "'s", "12", "?!", "."]
PARTS += ["<|endoftext|>", "</s>", "<unk>", "<0x41>", "\x00"]


@given(left=st.sets(st.integers(0, 60)), right=st.sets(st.integers(0, 300)))
def test_common_ends(left, right):
    left, right = sorted(left), sorted(right)
    shared = [(left.index(x), right.index(x)) for x in left if x in right]
    assert common_ends(left, right) == shared
    assert common_ends(right, left) == [(j, i) for i, j in shared]


@pytest.fixture(scope="module")
def aligner():
    alignment = TokenAlignment(*FILES)
    return Aligner(alignment.left, alignment.right)


@pytest.fixture(scope="module")
def libraries():
    left, right = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    left.encode_special_tokens = True
    return left, right


def whole(aligner, libraries, text):
    """Groups and linked pairs of a text that the tokenizers' own libraries encode in one piece."""
    left, right = libraries[0].encode(f" {text}", add_special_tokens=False).ids, libraries[1].encode(text)
    ends = []
    for ids, names in ((left, aligner.left_bytes), (right, aligner.right_bytes)):
        parts = [names[i] for i in ids]
        if not text or b"".join(parts) != f" {text}".encode():
            return 0, 0, [], []
        ends.append([len(b"".join(parts[: i + 1])) for i in range(len(parts))])
    groups, pairs, i, j = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        a, b = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append("|".join(",".join(map(str, part)) for part in (left[i:a], right[j:b])))
        pairs.append((left[a - 1], right[b - 1]))
        i, j = a, b
    return len(left), len(right), groups, pairs


@needs_files
@settings(max_examples=500, deadline=None)
@given(parts=st.lists(st.sampled_from(PARTS) | st.text(st.characters(max_codepoint=0x24F), max_size=5), max_size=16))
def test_chunks_add_up_to_the_whole_text(aligner, libraries, parts):
    text = "".join(parts)
    n_left, n_right, groups, _ = whole(aligner, libraries, text)
    assert aligner.aligned(text)[:4] == (n_left, n_right, len(groups), ";".join(groups))


@needs_files
def test_counts_over_all_documents(aligner, libraries, make_docs):
    texts = ["the cat sat on the mat", "The unbelievable cats", "", None, "the the ▁ the", "a\r\nb  the", "the cat sat on the mat", "x" * 5000]
    expected, counts = [whole(aligner, libraries, t or "") for t in texts], Counter()
    for *_, pairs in expected:
        counts.update(pairs)
    top = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = make_docs(list(enumerate(texts)))
    found = {r.doc_id: tuple(r)[1:] for r in with_counts(TokenAlignment(*FILES).aligned(docs)).collect()}
    for i, (n_left, n_right, groups, pairs) in enumerate(expected):
        best = sum(counts[p] == top[p[1]] for p in pairs)
        assert found[i] == (n_left, n_right, len(groups), ";".join(groups), best, sum(counts[p] for p in pairs))
    assert with_counts(TokenAlignment(*FILES).aligned(docs.limit(0))).count() == 0
