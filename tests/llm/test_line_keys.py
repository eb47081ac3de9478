import numpy as np

from airloom.llm.line_keys import BLOCK_BYTES, block_keys, half_keys, line_keys, read_lines, run_keys, word_keys


def test_words_hash_alike_wherever_they_stand():
    words = [b"w%d" % (i % 1000) for i in range(BLOCK_BYTES // 3)]
    long = read_lines(b" ".join(words) + b"\n\n" + b"x" * (2 * BLOCK_BYTES) + b" w7")
    few = read_lines(b"\n".join(words[:1000]))
    assert list(long.n_words) == [len(words), 0, 2]
    assert np.array_equal(long.words[: len(words)], np.resize(few.words, len(words)))
    assert long.words[-1] == few.words[7] and len(np.unique(few.words)) == 1000


def test_line_keys_depend_on_words_and_their_order_only():
    lines = read_lines(b"one two\n\t one  two\r\ntwo one\none\n\nonetwo")
    for keys in line_keys(lines):
        assert keys[0] == keys[1] and len(set(keys[[0, 2, 3, 4, 5]])) == 5
    assert list(read_lines(b"").n_words) == [0]


def test_lines_share_keys_of_what_an_edit_leaves():
    words = [b"w%d" % i for i in range(30)]
    for at in range(30):
        for new in ([], [b"new"], [b"new", words[at]]):
            lines = read_lines(b" ".join(words) + b"\n" + b" ".join(words[:at] + new + words[at + 1 :]))
            keys, line = half_keys(lines, np.arange(2))
            assert set(keys[line == 0]) & set(keys[line == 1])
            blocks, of_block = block_keys(lines, 8, 4)
            runs, of_run = run_keys(lines, np.arange(2), 8, 4)
            assert len(set(blocks[of_block == 0]) - set(runs[of_run == 1])) <= 1
    assert len(run_keys(read_lines(b"a b c"), np.arange(1), 8, 4)[0]) == 0


def test_repeated_words_of_a_line_get_keys_of_their_own():
    lines = read_lines(b"a b a b a\n\nb a a b\nc")
    keys, line = word_keys(lines, 1)
    assert list(line) == [0] * 5 + [2] * 4 + [3] and len(set(keys[:5])) == 5 and len(set(keys)) == 6
    assert set(keys[line == 2]) < set(keys[line == 0])
    pairs, line = word_keys(lines, 2)
    assert list(line) == [0] * 4 + [2] * 3 and len(set(pairs)) == 5 and not set(pairs) & set(keys)
