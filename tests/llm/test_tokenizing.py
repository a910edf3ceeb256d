"""Tests for word token cache correctness and the memory usage of tokenization tasks."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizing
from tallyhouse.llm.queries import vocabulary_file
from tallyhouse.llm.tokenizing import (
    WordTokenCache,
    pack_token_ids,
    build_word_token_cache,
)
from tallyhouse.llm.words import WordBatch

WORKER_TASKS_SCRIPT = """
import resource, sys
from pathlib import Path
from tallyhouse.llm.tokenizing import load_tokenizer

definition = Path(sys.argv[1]).read_text(encoding="utf-8")
for task in range(12):
    model = load_tokenizer(definition).model
    for number in range(10_000):
        model.tokenize(f"word{number}")
    del model
    print(int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize())
"""


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("room", [0, 1 << 20])
def test_cached_and_uncached_words_match_tokenizer_ids(monkeypatch, kind, room):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", room)
    monkeypatch.setattr(tokenizing, "_WORDS_AT_ONCE", 3)
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    cache = build_word_token_cache(tokenizer)
    for texts in (
        [""],
        ["Größe, größe?! ... it's 3.5%", " \n", "山風. a.b. café; #tag"],
        ["café Größe!  new, it's", "#tag größe?! newer"],
        ["café"],
    ):
        actual = cache.of_texts(WordBatch(pa.array(texts, kind))).split()
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected


def test_cached_word_is_not_encoded_again():
    encoded_words = []
    cache = WordTokenCache(
        lambda word: encoded_words.append(word) or pack_token_ids([len(word)])
    )
    for text in ("a bb a", "ccc bb", "a ccc"):
        assert cache.of_texts(WordBatch(pa.array([text]))).values.tolist() == [
            *map(len, text.split())
        ]
    assert encoded_words == ["a", "bb", "ccc"]


@pytest.mark.parametrize(
    ("count", "width", "megabytes"), [(100_000, 8, 5), (600, 99_999, 25)]
)
def test_cache_memory_is_bounded_for_many_or_long_words(count, width, megabytes):
    batches = [
        WordBatch(
            pa.array([" ".join(str(n).zfill(width) for n in range(start, count, 10))])
        )
        for start in range(10)
    ]
    cache = WordTokenCache(lambda word: pack_token_ids([1, 2]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in batches:
            cache.of_texts(batch)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < megabytes << 20


def test_repeated_tokenizer_loads_do_not_leak_worker_memory():
    command = [
        sys.executable,
        "-c",
        WORKER_TASKS_SCRIPT,
        vocabulary_file("word_bpe_49k.json"),
    ]
    rss_samples = subprocess.check_output(
        command, cwd=Path(__file__).parents[2]
    ).split()
    assert int(rss_samples[-1]) - int(rss_samples[3]) < 16 << 20
