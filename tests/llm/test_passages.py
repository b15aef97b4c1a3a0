import random

from quarry.llm.passages import repeated_passages


def text_of(pick, length):
    return [f"w{pick.randrange(10**7)}" for _ in range(length)]


def test_copied_passages_are_found_and_clean_documents_left_alone(spark):
    pick = random.Random(5)
    rows, expected = [], {}
    for at in range(0, 300, 3):
        passage = text_of(pick, pick.randrange(51, 200))
        for doc_id in (at, at + 1):
            before = text_of(pick, pick.randrange(100))
            lines = pick.choice([" ", "\n"])
            rows.append((doc_id, " ".join(before) + lines + " ".join(passage) + lines + " ".join(text_of(pick, 70))))
            expected[doc_id] = (len(before), len(before) + len(passage))
        rows.append((at + 2, "\n".join(" ".join(text_of(pick, 60)) for _ in range(3))))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(expected)
    for row in found:
        start, end = expected[row.doc_id]
        assert (row.start, row.end) == (start, end)
        assert row.first_doc_id == row.doc_id - row.doc_id % 3
        assert row.removed == (row.doc_id % 3 == 1)


def test_a_longer_copy_is_covered_beyond_the_first_document(spark):
    pick = random.Random(7)
    passage = text_of(pick, 75)
    rows = [(at, " ".join(text_of(pick, 40) + part + text_of(pick, 40))) for at, part in enumerate([passage[:60], passage, passage])]
    covered = {1: set(), 2: set()}
    for row in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).filter("removed").collect():
        covered[row.doc_id].update(range(row.start, row.end))
    assert covered == {1: set(range(40, 100)), 2: set(range(40, 115))}


def test_copies_that_part_at_any_word(spark):
    """Every word that stands in an earlier document inside a long enough copy is to be removed."""
    pick = random.Random(8)
    passage = text_of(pick, 100)
    rows = [(at, text_of(pick, 30) + passage[at % 7 : 60 + 3 * at] + text_of(pick, 30)) for at in range(14)]
    docs = spark.createDataFrame([(at, " ".join(words)) for at, words in rows], "doc_id long, text string")
    removed = {at: set() for at, _ in rows}
    for row in repeated_passages(docs).filter("removed").collect():
        removed[row.doc_id].update(range(row.start, row.end))
    for at, words in rows:
        earlier = {word for other, own in rows[:at] for word in own}
        assert removed[at] == {place for place, word in enumerate(words) if word in earlier}


def test_edited_paragraphs_are_found(spark):
    pick = random.Random(6)
    paragraph = text_of(pick, 90)
    edited = [*paragraph[:30], "changed", *paragraph[31:]]
    rows = [(1, "Intro\n" + " ".join(paragraph)), (2, "Other intro here\n" + " ".join(edited) + "\nend"), (3, " ".join(text_of(pick, 90)))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.end, r.first_doc_id, r.removed) for r in found} == {(1, 1, 91, 1, False), (2, 3, 93, 1, True)}


def test_odd_rows(spark, odd_documents):
    assert repeated_passages(odd_documents).count() == 0  # copies under one id only
    assert repeated_passages(odd_documents.limit(0)).count() == 0


def test_the_first_document_is_named_for_every_word_it_shares(spark):
    """Two copies go on together for a while after the passage, as the first document does; others go on
    differently. No word that the first document has may be put down to a later one."""
    pick = random.Random(9)
    passage = text_of(pick, 120)
    shared = {0: 110, 1: 120, 2: 120, 3: 110, 4: 97, 5: 110, 6: 120, 7: 103}
    rows = [(str(at), " ".join(text_of(pick, 25) + passage[:length] + text_of(pick, 25))) for at, length in shared.items()]
    found = {(row.doc_id, row.first_doc_id): (row.start, row.end)
             for row in repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    for at, length in shared.items():
        assert found[str(at), "0"] == (25, 25 + min(length, shared[0]))
