from sellerflow.llm.quotations import link_quotations

# Mail made up for these tests.
MAIL = [
    (1, "Hello there"),
    (2, "Hello there"),
    (3, "First answer\nOn Monday Ann wrote:\n> Hello there"),
    (4, "Second  question\n\n> first answer\n>> Hello there"),
    (5, "Third\n> Second question\n> > First answer\n>>> Hello there"),
    (6, "Side answer\r\n> Hello\r\n> there"),
    (7, "Quotes nobody\n> never written"),
    (8, None), (9, ""), (10, "> Hello there"), (11, "a > b"),
]


def test_replies_find_their_parents(spark):
    rows = link_quotations(spark.createDataFrame([(*row, "x") for row in MAIL + [MAIL[2]]], "message_id long, text string, turn string")).collect()
    found = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in rows}
    assert len(rows) == len(MAIL)
    assert found == {
        1: (1, 0, None, "Hello there"), 2: (2, 0, None, "Hello there"), 3: (1, 1, 1, "First answer"), 4: (1, 2, 3, "Second  question\n"),
        5: (1, 3, 4, "Third"), 6: (1, 4, 1, "Side answer"), 7: (7, 0, None, "Quotes nobody"), 8: (8, 0, None, ""), 9: (9, 0, None, ""), 10: (1, 5, 1, ""), 11: (11, 0, None, "a > b"),
    }


def test_the_passage_answered_tells_equal_messages_apart(spark):
    rows = [(1, "A"), (2, "B"), (3, "Yes\n> A"), (4, "Yes\n> B"), (5, "Good\n> Yes\n> > B"), (6, "Bad\n> Yes\n> > A"), (None, "A")]
    found = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: 4, 6: 3}


def test_partial_and_nested_quotes(spark):
    rows = [
        (1, "First point.\n\nSecond point\nin two lines."), (2, "Another opinion"),
        (3, "One paragraph\n> Second point\n> in two lines."),
        (4, "Both of you\n> Second point\n> in two lines.\n\nand\n\n> Another opinion"),
        (5, "To the third\n\nOn Monday Ann wrote:\n\n> One paragraph\n>\n> On Sunday Bob wrote:\n> > Second point\n> > in two lines."),
        (6, "On Linux, run the following:\nmake"), (7, "Thanks\n> On Linux, run the following:\n> make"),
    ]
    found = {r.message_id: (r.parent_id, r.text) for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: parent for i, (parent, _) in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: None, 7: 6}
    assert found[6][1] == rows[5][1] and found[5][1].strip() == "To the third"


def test_very_long_lines_and_many_lines(spark):
    rows = [(1, "a"), (2, ">" * 1_000_000 + " a"), (3, "b\n" + "> a\n" * 50_000), (4, " >" * 100_000), (5, "On " + "x" * 300_000 + ":\n> a")]
    found = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: None, 2: 1, 3: None, 4: None, 5: 1}


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0
