"""Brute-force reference implementations of the text operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, product, takewhile

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def _find_validated_spans(text, rules):
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )
    return _find_validated_spans(text or "", rules)


def find_pii_spans(text):
    def get_digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def is_valid_card(match):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(get_digits(match)))
        )
        return 14 <= len(get_digits(match)) <= 19 and luhn_sum % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    )
    return _find_validated_spans(text or "", rules)


def remove_repeated_spans(texts, window_size):
    """Return the removed byte spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes = [
        [hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    results = []
    for data, doc_hashes in zip(encoded, hashes):
        mask = bytearray(len(data))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", mask)], remaining_bytes)
        )
    return results


def shared_passages(rows, n):
    """For each (id, text) row, return the byte spans covered by word n-grams that also occur in a different row."""
    ngrams, rows_by_hash = [], defaultdict(set)
    for row in rows:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", (row[1] or "").encode()))
        words = [match[0] for match in matches]
        bounds = enumerate(zip(matches, matches[n - 1 :]))
        ngrams.append(
            [
                (hash(tuple(words[i : i + n])), first.start(), last.end())
                for i, (first, last) in bounds
            ]
        )
        for ngram_hash, _, _ in ngrams[-1]:
            rows_by_hash[ngram_hash].add(row)
    results = []
    for (_, text), doc_ngrams in zip(rows, ngrams):
        mask = bytearray(len((text or "").encode()))
        for ngram_hash, start, end in doc_ngrams:
            if len(rows_by_hash[ngram_hash]) > 1:
                mask[start:end] = b"\1" * (end - start)
        results.append([match.span() for match in re.finditer(b"\1+", mask)])
    return results


def shingles(text):
    words = split_words((text or "").translate(_LOWER))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard_links(rows):
    """Return the Jaccard similarity of each near-duplicate pair, keyed by (higher ID, lower ID)."""
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(row_index)
    similarities = {}
    for i, j in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i] | shingle_sets[j])
        if 100 * intersection_size >= 75 * union_size:
            similarities[max(rows[i][0], rows[j][0]), min(rows[i][0], rows[j][0])] = (
                intersection_size / union_size
            )
    return similarities


def connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def near_duplicate_groups(rows):
    component_ids = connected_components(
        [doc_id for doc_id, _ in rows], jaccard_links(rows)
    )
    return [
        (doc_id, len(shingles(text)), component_ids[doc_id]) for doc_id, text in rows
    ]


def leaks(docs, items):
    """Return (doc_id, item_id) pairs where the document contains at least 75% of the item's shingles by weight."""

    def get_shingle_weights(text):
        words = re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+",
            (text or "").lower(),
        )
        ngrams = zip(*(words[offset:] for offset in range(5)))
        return {
            ngram: sum(min((len(word.encode()) + 2) // 3, 4) for word in ngram)
            for ngram in ngrams
        }

    item_weights = [
        (item_id, weights)
        for item_id, text in items
        if (weights := get_shingle_weights(text))
    ]
    return {
        (doc_id, item_id)
        for doc_id, doc_shingles in (
            (doc_id, get_shingle_weights(text)) for doc_id, text in docs
        )
        for item_id, weights in item_weights
        if sum(weight for shingle, weight in weights.items() if shingle in doc_shingles)
        >= 0.75 * sum(weights.values())
    }


def equal_blocks(left, right):
    """Yield the index range in ``left`` of the longest common run starting at each pair of matching positions."""
    for i, j in product(range(len(left)), range(len(right))):
        if left[i] == right[j]:
            common_prefix = takewhile(
                lambda pair: pair[0] == pair[1], zip(left[i:], right[j:])
            )
            yield range(i, i + len(list(common_prefix)))


def find_duplicate_lines(rows, find_blocks=equal_blocks):
    """Return each document's line indices that fall in a sufficiently long block shared with an earlier document."""

    def get_heading(lines):
        non_empty = [line for line in lines if line]
        return non_empty[0] if len(non_empty) > 1 and len(non_empty[0]) < 200 else None

    docs = [
        (doc_id, [line.strip(" \t\r") for line in text.split("\n")])
        for doc_id, text in sorted(rows)
    ]
    duplicate_lines = {doc_id: set() for doc_id, _ in rows}
    for (_, earlier), (doc_id, current) in combinations(docs, 2):
        for block in (
            find_blocks(current, earlier) if set(current) & set(earlier) else ()
        ):
            text, prefix = "".join(current[i] for i in block), "".join(
                current[: block[-1] + 1]
            )
            is_heading = (
                text == prefix == get_heading(current) == get_heading(earlier)
                and earlier.count(text) == 1
            )
            if text and len(text) >= min(40, len("".join(current))) and not is_heading:
                duplicate_lines[doc_id].update(block)
    return duplicate_lines


def source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del active_weights[source]
