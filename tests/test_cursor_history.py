"""Cursor history audits over commit numbers that cross bucket edges."""

from logyard.functions.buckets import BUCKET_BITS
from logyard.operators.cursors import CURSOR_MOVES_SQL, cursor_moves
from tests.edge import make_store
from tests.oracle import assert_same


def test_cursor_moves_carry_across_commit_buckets(spark):
    width = 1 << BUCKET_BITS
    # Made-up commits of two cursors, with commit numbers on both sides of bucket edges, an
    # empty bucket between two commits, a repeated row and a move back.
    commits = [
        ("a", "t", 0, 10, 1),
        ("a", "t", 0, 20, width - 1),
        ("a", "t", 0, 20, width - 1),
        ("a", "t", 0, 25, width),
        ("a", "t", 0, 5, width + 3),
        ("a", "t", 0, 5, 4 * width + 1),
        ("a", "t", 0, 40, 4 * width + 2),
        ("a", "t", 1, 7, 3 * width),
        ("b", "t", 0, 3, 2),
        ("b", "T", 0, 4, 2 * width),
    ]
    store = make_store(spark, cursors=commits)
    moves = cursor_moves(store.cursor_history())
    assert_same(moves, store_tables(store), CURSOR_MOVES_SQL)
    got = moves.collect()
    directions = {(r[0], r[1], r[2], r[3]): r[7] for r in got}
    assert directions[("a", "t", 0, width)] == "forward"
    assert directions[("a", "t", 0, 4 * width + 1)] == "same"
    assert directions[("a", "t", 0, width + 3)] == "back"
    assert directions[("b", "T", 0, 2 * width)] == "first"


def store_tables(store):
    return store.work_dir.rsplit("/", 1)[0]
