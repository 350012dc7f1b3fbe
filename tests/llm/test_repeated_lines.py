from tidemark.llm.repeated_lines import chunked, without_repeats

PASSAGE = [f"line number {i} of a passage that many texts hold" for i in range(60)]


def test_passage_goes_where_it_repeats(make_docs):
    texts = {i: "\n".join([f"own start {i}", f"more {i}"] * 2 + PASSAGE + [f"own end {i}"]) for i in range(3)}
    found = {r.doc_id: r for r in without_repeats(make_docs(list(texts.items()))).collect()}
    assert found[0].text == texts[0]
    for i in (1, 2):
        assert found[i].removed_lines >= 45
        assert f"own start {i}" in found[i].text and f"own end {i}" in found[i].text
        assert found[i].n_lines - found[i].removed_lines == len(found[i].text.split("\n"))


def test_short_passages_go_whole_between_differing_lines(make_docs):
    texts = {i: "\n".join([f"a{i}", f"b{i}", *PASSAGE[i : i + 5], f"c{i}", "", PASSAGE[40], "", PASSAGE[41], f"d{i}", PASSAGE[50]]) for i in range(4)}
    found = {r.doc_id: r.text for r in without_repeats(make_docs(list(texts.items()))).collect()}
    assert found[0] == texts[0]
    for i in (1, 2, 3):
        assert [line for line in found[i].split("\n") if line] == [f"a{i}", f"b{i}", PASSAGE[i + 4], f"c{i}", f"d{i}", PASSAGE[50]]


def test_first_occurrence_stays_whole(make_docs):
    rows = [(1, "a\na\na\na"), (2, "x\ny\nz\nx\ny"), (None, "p\nq\nr"), (None, "p\nq\ns")]
    found = {r.text for r in without_repeats(make_docs(rows)).collect()}
    assert {"a\na\na\na", "x\ny\nz"} < found
    assert found & {"r", "s"} and found & {"p\nq\nr", "p\nq\ns"}


def test_chunks_hold_all_lines_in_order(make_docs):
    text = "\n".join(str(i * i) for i in range(500)) + "\n"
    (row,) = chunked(make_docs([(1, text)])).collect()
    assert "\n".join(line for chunk in row.chunks for line in chunk) == text
    assert all(len(chunk) > 1 for chunk in row.chunks[1:])


def test_odd_rows(make_docs):
    same = "a\nb\nc"
    rows = [(1, None), (2, ""), (3, "one line"), (4, "one line"), (5, same), (5, same), (None, same), (7, "\n\n\n"), (8, "\n\n\n")]
    found = [(r.doc_id, r.text) for r in without_repeats(make_docs(rows)).collect()]
    assert len(found) == len(rows)
    assert {(1, None), (2, ""), (3, "one line"), (4, "one line"), (5, same), (7, "\n\n\n"), (8, "\n\n\n")} <= set(found)
    assert (None, same) not in found
    assert without_repeats(make_docs([])).count() == 0
