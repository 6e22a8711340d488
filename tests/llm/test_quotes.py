from clicktally.llm import quotes

# Messages made up for these tests.
MAIL = [
    ("a", "m1", 1, "Shall we meet?\nI am free on Monday."),
    ("a", "m2", 2, "> Shall we meet?\n> I am free on Monday.\n\nMonday is fine."),
    ("a", "m3", 3, ">> Shall we meet?\n> > I am free  on MONDAY.\n>\n> Monday is fine.\nSee you."),
    ("a", "m4", 4, "Just one point.\n> I am free on Monday.\nSo am I."),
    ("a", "m5", 5, "> Never written here\nHello"),
    ("b", "m6", 6, "> Shall we meet?\n> I am free on Monday.\nNot on this list."),
    ("a", "m7", 7, None),
    ("a", "m2", 2, "> Shall we meet?\n> I am free on Monday.\n\nMonday is fine."),
    ("a", None, 8, "> Monday is fine."),
]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "list_id string, message_id string, sent int, text string, depth int")


def test_replies_are_linked_and_ordered(spark):
    found = {r.message_id: r for r in quotes.conversations(_frame(spark, MAIL)).collect()}
    assert {i: (r.conversation_id, r.position, r.depth, r.reply_to) for i, r in found.items()} == {
        "m1": ("m1", 0, 0, None), "m2": ("m1", 1, 1, "m1"), "m4": ("m1", 2, 1, "m1"), "m3": ("m1", 3, 2, "m2"),
        "m5": ("m5", 0, 0, None), "m6": ("m6", 0, 0, None), "m7": ("m7", 0, 0, None)}
    assert found["m3"].text == "See you." and found["m4"].text == "Just one point.\nSo am I." and found["m7"].text == ""


def test_a_long_chain_and_no_messages(spark):
    rows = [("a", f"m{i:03}", i, (f"> Remark {i - 1}\n" if i else "") + f"Remark {i}") for i in range(100)]
    found = quotes.conversations(_frame(spark, rows)).orderBy("position").collect()
    assert [(r.conversation_id, r.message_id, r.depth) for r in found] == [("m000", f"m{i:03}", i) for i in range(100)]
    assert quotes.conversations(_frame(spark, rows).limit(0)).count() == 0


def test_the_earliest_row_of_an_id_counts(spark):
    """Rows that share an id but not their time must not make two messages answer each other."""
    rows = [("a", "m1", 1, "Made-up offer"), ("a", "m1", 5, "> Made-up answer\nA later version"), ("a", "m2", 3, "> Made-up offer\nMade-up answer")]
    found = {r.message_id: (r.conversation_id, r.position, r.reply_to, r.text) for r in quotes.conversations(_frame(spark, rows)).collect()}
    assert found == {"m1": ("m1", 0, None, "Made-up offer"), "m2": ("m1", 1, "m1", "Made-up answer")}


def test_equal_texts_are_told_apart_by_time_and_deeper_quotes(spark):
    """Made-up messages of two conversations that both hold the answer "Yes."."""
    rows = [("a", "m1", 1, "Is it red?"), ("a", "m2", 2, "> Is it red?\nYes."), ("a", "m3", 3, "> Yes.\nGood."),
            ("a", "n1", 4, "Is it round?\nAnd small?"), ("a", "n2", 5, "> Is it round?\n> And small?\nYes."),
            ("a", "n3", 6, "> Yes.\nFine."), ("a", "m4", 7, ">> Is it red?\n> Yes.\nSure?"),
            ("a", "o1", 8, "Yes."), ("a", "n4", 9, ">> And small?\n> Yes.\nHow small?"), ("a", "o2", 10, "> Yes.\nWhat?"),
            ("a", "o3", 10, "> What?\nSent at the same time")]
    found = {r.message_id: (r.conversation_id, r.reply_to) for r in quotes.conversations(_frame(spark, rows)).collect()}
    assert found == {"m1": ("m1", None), "m2": ("m1", "m1"), "m3": ("m1", "m2"), "m4": ("m1", "m2"),
                     "n1": ("n1", None), "n2": ("n1", "n1"), "n3": ("n1", "n2"), "n4": ("n1", "n2"),
                     "o1": ("o1", None), "o2": ("o1", "o1"), "o3": ("o3", None)}
