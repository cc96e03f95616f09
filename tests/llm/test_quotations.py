from reelrank.llm import quotations

# Invented mail.
MAIL = [
    (1, "Shall we meet on Monday?\nThe small room is free."),
    (2, "On Sunday, Ann wrote:\n> Shall we meet on\n> Monday? The small room is free.\n\nYes, at ten."),
    (3, "> > The small room is free.\n> Yes,  at TEN!\n\nI will be late.\n> no such passage\n"),
    (4, "Yes, at ten."),
    (5, ">>> Shall we meet on Monday?\nLate answer"),
    (6, "> quoted from nowhere\nhello"),
    (7, None), (8, ""), (9, "> I will be late.\n> Shall we meet on Monday?\n>\nBoth."),
    (None, "> Yes, at ten.\nWho am I?"), (4, "Yes, at ten."),
]


def test_replies_and_texts(spark):
    frame = spark.createDataFrame([(*m, "clash") for m in MAIL], "message_id long, text string, parent_id string").repartition(4)
    got = {(r.message_id, r.conversation_id, r.reply, r.parent_id, r.text) for r in quotations.conversations(frame).collect()}
    assert got == {
        (1, 1, 0, None, MAIL[0][1]), (2, 1, 1, 1, "Yes, at ten."), (3, 1, 2, 2, "I will be late."), (4, 4, 0, None, "Yes, at ten."),
        (5, 1, 1, 1, "Late answer"), (6, 6, 0, None, "hello"), (7, 7, 0, None, ""), (8, 8, 0, None, ""),
        (9, 1, 1, 1, "Both."), (None, None, 0, None, "Who am I?"),
    }
    assert quotations.conversations(frame).count() == len(MAIL)
    assert quotations.conversations(frame.limit(0)).count() == 0


def test_long_chain(spark):
    mail = [(i, (f"> line number {i - 1}\n" if i else "") + f"line number {i}") for i in range(37)]
    got = quotations.conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.reply) for r in got} == {(i, 0, i) for i in range(37)}


def test_repeated_messages_are_told_apart(spark, monkeypatch):
    # Invented mail: two conversations with the same question and the same answer, mixed in time.
    mail = [
        (1, "Can you help?"), (2, "> Can you help?\nWith what?"), (100, "Can you help?"), (101, "> Can you help?\nYes"),
        (102, "Is it late?"), (103, "> Is it late?\nYes"), (104, ">> Can you help?\n> Yes\nThanks"),
        (105, "Thanks\n> Yes\n>> Is it late?"), (106, "> Yes\nGood"),
    ]
    want = {1: None, 2: 1, 100: None, 101: 100, 102: None, 103: 102, 104: 101, 105: 103, 106: 103}
    frame = spark.createDataFrame(mail, "message_id long, text string")
    for part in (1 << 10, 2, 1):
        monkeypatch.setattr(quotations, "PART_MESSAGES", part)
        got = quotations.conversations(frame).collect()
        assert {r.message_id: r.parent_id for r in got} == want
        assert {r.message_id for r in got if r.conversation_id == 100} == {100, 101, 104}
