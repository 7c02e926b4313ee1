"""Brute-force reference implementations of the exact operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

WHITE_SPACE = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def spans(flags: list[bool]) -> list[dict]:
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def find_repeated_bytes(texts: dict[int, str | None], length: int) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = [True] * length
        seen.update(windows)
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "spans": spans(removal_mask),
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


def repeated_words(texts: dict[int, str | None], length: int) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            window = tuple(tokens[start : start + length])
            if window in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(window)
        results[doc_id] = {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_removed": sum(removal_mask),
            "spans": spans(removal_mask),
            "text": [
                token
                for token, is_removed in zip(tokens, removal_mask)
                if not is_removed
            ],
        }
    return results


def shingle_set(text: str | None, size: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def jaccard_components(
    texts: dict[int, str | None], shingle_size: int, threshold: float
) -> dict[int, dict]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    components = {doc_id: {doc_id} for doc_id in shingles}
    ids_by_size = sorted(
        (doc_id for doc_id in shingles if shingles[doc_id]),
        key=lambda d: len(shingles[d]),
    )
    for small_doc_id, large_doc_id in combinations(ids_by_size, 2):
        a = shingles[small_doc_id]
        b = shingles[large_doc_id]
        if denominator * len(a) >= numerator * len(b) and denominator * len(
            a & b
        ) >= numerator * len(a | b):
            merged = components[small_doc_id] | components[large_doc_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(members),
        }
        for doc_id, members in components.items()
    }


def quality_counts(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = (
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    )
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def remove_boilerplate(rows: list[dict], min_sites: int) -> dict[int, str | None]:
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if row["source"] is not None and words(line):
                sites_by_line[line.strip(WHITE_SPACE)].add(row["source"])

    def clean_text(text: str) -> str:
        lines = text.split("\n")
        return "\n".join(
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        )

    return {row["doc_id"]: row["text"] and clean_text(row["text"]) for row in rows}


def local_alignment_score(
    pattern: list, text: list, min_diagonal: int, max_diagonal: int
) -> int:
    scores = defaultdict(int)
    for i, pattern_token in enumerate(pattern):
        for j, text_token in enumerate(text):
            if min_diagonal <= j - i <= max_diagonal:
                diagonal_score = scores[i - 1, j - 1] + (
                    2 if pattern_token == text_token else -1
                )
                scores[i, j] = max(
                    0, diagonal_score, scores[i - 1, j] - 1, scores[i, j - 1] - 1
                )
    return max(scores.values(), default=0)
