"""Brute-force reference implementations of the operators."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from starsift.llm.license_templates import PHRASES
from starsift.llm.token_groups import DEFAULT_PIECE_FILE
from starsift.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import sort_distinct_docs


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def consecutive_spans(positions):
    """Merge a set of positions into maximal half-open spans of consecutive values."""
    starts, ends = (
        sorted(p for p in positions if p + step not in positions) for step in (-1, 1)
    )
    return [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]


def repeated_spans(rows, length):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_docs(rows):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        deduped_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results[doc_id, text] = (
            doc_id,
            len(data),
            consecutive_spans(removed),
            deduped_bytes,
        )
    return [results[row[:2]] for row in rows]


def quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def apply_quality_rules(rows):
    """Apply the default rules to ``(doc_id, text, source)`` rows and return ``(doc_id, base_failed, kept)`` per row."""

    def normalize_lines(text):
        return [
            tuple(split_on_whitespace(re.sub("[0-9]", "0", line)))
            for line in lower(text).split("\n")
        ]

    distinct_docs = {(text or "", host) for _, text, host in rows}
    results = []
    docs_per_host = Counter(host for _, host in distinct_docs)
    line_doc_freq = Counter(
        (host, line)
        for text, host in distinct_docs
        for line in set(normalize_lines(text))
    )
    for doc_id, text, host in rows:
        n_words, *_, n_repeated = quality_metrics(text)
        max_doc_freq = min(max(5, docs_per_host[host] / 100), 100)
        n_remaining = sum(
            len(line)
            for line in normalize_lines(text)
            if line_doc_freq[host, line] <= max_doc_freq
        )
        failed = n_words < 50 or 2 * n_repeated > n_words
        results.append(
            (doc_id, failed, not failed and n_remaining >= max(50, n_words / 2))
        )
    return results


def fingerprint(text, width=3):
    words = split_on_whitespace(lower(text))
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(rows, max_distance=3):
    """Return ``(doc_id, fingerprint, component_id)`` per row, with unsigned fingerprints."""
    fingerprints = [fingerprint(row[1]) for row in rows]
    results = []
    for row, doc_fingerprint in zip(rows, fingerprints):
        visited, frontier = set(), {doc_fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                p
                for p in fingerprints
                for q in frontier
                if (p ^ q).bit_count() <= max_distance
            } - visited
        ids = [
            other[0]
            for other, p in zip(rows, fingerprints)
            if p in visited and other[0] is not None
        ]
        results.append((row[0], doc_fingerprint, min(ids, default=None)))
    return results


def edit_distance(a, b, limit):
    """Return the Levenshtein distance, capped at ``limit + 1``, by trying every edit at the first mismatch."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or limit == 0:
        return min(max(len(a), len(b)), limit + 1)
    return 1 + min(
        edit_distance(x, y, limit - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def deduplicate_lines(rows, max_edits, chars_per_edit):
    first_seen, results = {}, {}
    for doc_id, text in sort_distinct_docs(rows):
        lines, removed = (text or "").split("\n"), {}
        for line_no, line in enumerate(lines):
            if not split_on_whitespace(line):
                continue
            for other, source in first_seen.items():
                allowed = min(max_edits, min(len(line), len(other)) // chars_per_edit)
                if (
                    abs(len(line) - len(other)) <= allowed
                    and (edits := edit_distance(line, other, allowed)) <= allowed
                ):
                    removed[line_no] = {"line_no": line_no, **source, "edits": edits}
                    break
            first_seen.setdefault(
                line, {"source_doc_id": doc_id, "source_line_no": line_no}
            )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            list(removed.values()),
            deduped_text,
        )
    return [results[row[:2]] for row in rows]


def build_ngram_index(items):
    """Map each word 10-gram to the IDs of the items containing it. Shorter items are indexed as a single n-gram."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[i : i + 10])].add(item_id)
    return ngram_index


def find_ngram_matches(text, ngram_index):
    """Return the word count, the matched word count and the IDs of the items that share an n-gram with the text."""
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for i in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[i : i + size])):
                matched_positions.update(range(i, i + size))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def find_phrase_spans(text):
    words = tokenize_words(text)
    phrases = [(phrase.label, tokenize_words(phrase.text)) for phrase in PHRASES]
    spans = (
        (i, i + len(tokens), label, tokens)
        for i in range(len(words))
        for label, tokens in phrases
    )
    return [
        (start, end, label)
        for start, end, label, tokens in spans
        if words[start:end] == tokens
    ]


def best_notice_score(words, template):
    """Return the highest normalized edit similarity between the template and any span of the words."""
    best = 0
    prefix_lens = np.arange(len(template) + 1)
    # One row per span start seen so far, holding the edit distance to each template prefix.
    distances = np.empty((0, len(prefix_lens)), int)
    for word in words:
        distances = np.vstack([distances, prefix_lens])
        sub_costs = np.column_stack(
            [
                distances[:, 0] + 1,
                distances[:, :-1] + [word != other for other in template],
            ]
        )
        distances = (
            np.minimum.accumulate(
                np.minimum(distances + 1, sub_costs) - prefix_lens, axis=1
            )
            + prefix_lens
        )
        best = max(
            best,
            (1 - distances[:, -1] / np.maximum(distances[:, 0], len(template))).max(),
        )
    return float(best)


def best_containment(text, item, width):
    """Return the largest fraction of the item's shingles found in any item-sized window of the text."""
    words, item = tokenize_words(text), tokenize_words(item)
    width = min(width, len(item))
    doc_shingles, item_shingles = (
        [tuple(seq[i : i + width]) for i in range(len(seq) - width + 1)]
        for seq in (words, item)
    )
    overlaps = (
        len(set(item_shingles).intersection(doc_shingles[i : i + len(item_shingles)]))
        for i in range(len(doc_shingles))
    )
    return max(overlaps, default=0) / len(set(item_shingles))


def find_pattern_matches(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text or "")
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def fit_char_markov_model(tokens):
    """Return a character bigram probability function, interpolated with unigram and uniform probabilities."""
    bigram_counts = Counter(pair for token in tokens for pair in pairwise(token))
    from_counts, to_counts = (
        Counter(pair[i] for pair in bigram_counts.elements()) for i in (0, 1)
    )

    def transition_prob(a, b):
        unigram_prob = to_counts[b] / to_counts.total()
        return (
            0.85
            * (bigram_counts[a, b] / from_counts[a] if from_counts[a] else unigram_prob)
            + 0.14 * unigram_prob
            + 0.01 / 128
        )

    return transition_prob


def find_secrets(text, random_model, background_model):
    """Return the regex matches, plus long strings not covered by them that are more likely under the random model."""
    findings = find_pattern_matches(text)
    for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text or ""):
        log_ratios = [
            math.log2(random_model(*pair) / background_model(*pair))
            for pair in pairwise(match[0])
        ]
        is_covered = any(
            start <= match.start() and match.end() <= end for _, start, end in findings
        )
        if (
            len(set(match[0])) >= 8
            and sum(log_ratios) > 0.5 * len(log_ratios)
            and not is_covered
        ):
            findings.append(("random", *match.span()))
    return sorted(findings, key=lambda finding: finding[1])


def token_groups(texts):
    """Yield each text's aligned ``(A ids, B ids)`` token groups, running both tokenizers on the whole text."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER_FILE))
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_dir / DEFAULT_PIECE_FILE)
    )
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    for text in texts:
        a, b = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ), tokenizer_b.encode(text or "")
        pieces, groups = [
            piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b
        ], [([], [])]
        if text and b"".join(pieces) == f" {text}".encode():
            # Byte-level tokens have one character per byte, so their string length is their byte length.
            ends = [
                dict(zip(accumulate(map(len, parts)), ids))
                for parts, ids in ((a.tokens, a.ids), (pieces, b))
            ]
            for offset in sorted(ends[0] | ends[1]):
                for side, id_by_end in zip(groups[-1], ends):
                    side += [id_by_end[offset]] if offset in id_by_end else []
                groups += [([], [])] if offset in ends[0] and offset in ends[1] else []
        yield groups[:-1]


def alignments(rows):
    """Return per-row alignment statistics and the number of rows containing each token pair.

    Each result row is ``(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum)``.
    """
    groups_by_row = list(token_groups(row[1] for row in rows))
    links = [
        Counter(pair for a, b in groups for pair in product(a, b))
        for groups in groups_by_row
    ]
    counts = Counter(pair for row_links in links for pair in row_links)
    max_counts = Counter()
    results = []
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for row, groups, row_links in zip(rows, groups_by_row, links):
        sizes = (sum(len(group[side]) for group in groups) for side in (0, 1))
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_best = sum(
            n for pair, n in row_links.items() if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * counts[pair] for pair, n in row_links.items())
        results.append(
            (
                row[0],
                *sizes,
                len(groups),
                row_links.total(),
                serialized,
                n_best,
                count_sum,
            )
        )
    return results, counts


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def leaf_digest(*fields):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_tree(digests, fan_out):
    """Return the Merkle root and each digest's inclusion proof as a list of ``{before, after}`` steps."""
    positions, proofs = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        groups = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions)
        ):
            proof.append(
                {
                    "before": "".join(groups[parent][:offset]),
                    "after": "".join(groups[parent][offset + 1 :]),
                }
            )
        digests, positions = [sha256("".join(group)) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return digests[0], proofs


def merkle_proofs(leaves, fan_out=16):
    """Return the root of ``(source, doc_id, leaf)`` rows and ``(doc_id, rank, leaf, subroot, proof)`` per row."""
    leaves_by_source, results = defaultdict(list), []
    for source, doc_id, leaf in sorted(
        leaves, key=lambda row: [(value is not None, value) for value in row]
    ):
        leaves_by_source[source].append((doc_id, leaf))
    subtrees = [
        merkle_tree([leaf for _, leaf in members], fan_out)
        for members in leaves_by_source.values()
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    for members, (subroot, proofs), subroot_proof in zip(
        leaves_by_source.values(), subtrees, subroot_proofs
    ):
        for (doc_id, leaf), proof in zip(members, proofs):
            results.append((doc_id, len(results), leaf, subroot, proof + subroot_proof))
    return root, results
