"""Dialogues here are made up for the tests."""

import itertools
import re

import pytest

from landledger.llm import dialogue_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def tried_out(turns, most=3):
    """The least (cost, edits) over all edits with up to ``most`` turns put in before each turn and at the end."""
    best = None
    choices = []
    for turn in turns + "$":
        fills = ["".join(x) for n in range(most + 1) for x in itertools.product("ua", repeat=n)]
        extra = 3 * turn.isupper()
        one = [("", "", 0)] if turn == "$" else [("D", "", 4)]
        if turn not in "-$":
            one += [("K", turn.lower(), extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices.append([("I" * len(f) + e, f + said, 3 * len(f) + c) for f in fills for e, said, c in one])
    for path in itertools.product(*choices):
        cost = sum(c for _, _, c in path)
        if (best is None or cost <= best[0]) and SOUND.fullmatch("".join(said for _, said, _ in path)):
            found = cost, "".join(e for e, _, _ in path)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("size", range(4))
def test_edits_equal_trying_all(size, monkeypatch):
    for block in (1, 2, 8):
        monkeypatch.setattr(repair, "BLOCK_TURNS", block)
        for turns in itertools.product("suaxSUA-" if size < 3 else "suA-", repeat=size):
            turns = "".join(turns)
            assert repair.cheapest_edits(turns) == tried_out(turns, 2 if size < 3 else 1), turns


def test_edits_equal_a_table_of_all_repairs_of_long_dialogues():
    random = __import__("random").Random(5)
    for size in (9, 40, 333):
        turns = "".join(random.choice("suuaauaxUA-") for _ in range(size))
        # Best (cost, edits) for each thing said last, turn by turn; "" stands for nothing.
        after = {"": "su", "s": "u", "u": "a", "a": "u"}
        best = {"": (0, "")}

        def filled(best):
            for _ in range(4):
                for said, (cost, edits) in list(best.items()):
                    new = after[said][-1]
                    best[new] = min(best.get(new, (1e9, "")), (cost + 3, edits + "I"))
            return best

        for turn in turns:
            now = {}
            for said, (cost, edits) in filled(best).items():
                extra = 3 * turn.isupper()
                found = [(said, cost + 4, "D")]
                if turn != "-":
                    found.append((after[said][-1], cost + 3 + extra, "R"))
                if turn.lower() in after[said]:
                    found.append((turn.lower(), cost + extra, "K"))
                for new, total, edit in found:
                    now[new] = min(now.get(new, (1e9, "")), (total, edits + edit))
            best = now
        filled(best)
        assert repair.cheapest_edits(turns) == min(best[x] for x in ("", "a") if x in best)


def test_a_very_long_dialogue_is_repaired_whole():
    cost, audit = repair.cheapest_edits("s" + "ua" * 100_000 + "u")
    assert (cost, audit) == (3, "K" * 200_002 + "I")


def table(spark, rows):
    rows = [(*row, "x", 7) for row in rows]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, cost int")


def test_faults_audit_and_repaired_turns(spark):
    rows = repair.examined(table(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi there! \n"), (1, 1, "assistant", "Hi there! \n"), (1, 4, "user", "Tell me"),
        (None, None, None, None), (None, 3, "user", "Alone?"), (2, 5, "system", " \t")]))
    faults = [(r.dialogue.conv_id, r.place, r.fault) for r in rows.orderBy("dialogue", "place").collect()]
    assert faults == [(None, 1, "blank"), (None, 2, None), (1, 1, None), (1, 2, None), (1, 3, "duplicate"), (1, 4, "truncated"), (2, 1, "blank")]
    audits = repair.audited(rows)
    found = {r.dialogue.conv_id: r[1:-1] for r in audits.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 8, "KKDD"), None: (0, 1, 0, 0, 1, 7, "DKI"), 2: (0, 1, 0, 0, 0, 4, "D")}
    turns = sorted(map(tuple, repair.repaired(rows, audits).collect()), key=str)
    assert turns == sorted([(1, 1, "user", "Hello."), (1, 2, "assistant", "Hi there! \n"), (None, 1, "user", "Alone?"), (None, 2, "assistant", "")], key=str)


def test_no_dialogues(spark):
    rows = repair.examined(table(spark, []))
    assert repair.repaired(rows, repair.audited(rows)).collect() == []
