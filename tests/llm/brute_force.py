"""Pure-Python reference implementations of the operators, sharing no code with the library."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from random import Random
from struct import pack

from xxhash import xxh64_intdigest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def pack_token_ids(ids):
    return pack(f"<{len(ids)}I", *ids)


def deduplicate_words(texts, window):
    """Return each text's words, excluding previously seen windows. Expects texts in id order."""
    seen, deduplicated = set(), []
    for doc_words in map(words, texts):
        removed = set()
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(doc_words) if i not in removed]
        )
    return deduplicated


def simhash(doc_words, shingle_size, weight=lambda term: 1):
    starts = range(max(len(doc_words) - shingle_size + 1, 1) if doc_words else 0)
    bit_sums = [0] * 64
    for term, count in Counter(
        " ".join(doc_words[i : i + shingle_size]).encode() for i in starts
    ).items():
        term_hash = xxh64_intdigest(term, 42)
        term_weight = count * weight(term)
        for bit in range(64):
            bit_sums[bit] += term_weight if term_hash >> bit & 1 else -term_weight
    return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def close_pairs(fingerprints, radius):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [pair for pair in pairs if hamming_distance(*pair) <= radius]


def make_fingerprint_clusters(num_centres, cluster_size, seed=0):
    """Generate distinct signed fingerprints clustered within a few bits of random centres."""
    rng, fingerprints = Random(seed), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_centres))]:
        variable_bits = rng.sample(range(64), 9)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            )
    return sorted((fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def baseline_text_stats(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(doc_words) < 50 or 100 * len(repeated) > 50 * len(doc_words),
    )


def find_baseline_secrets(text):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]
