"""A plain-Python model of the catalogue, built row by row from the delivered tables.

It follows the stated rules directly (Python's literal reader for the credit
cells, dictionaries for keys) and is only fit for small inputs; tests compare
the Spark jobs with it.
"""

from __future__ import annotations

import ast
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
CAST_KEYS = [("cast_id", "cast_id", True), ("character", "character_name", False), ("credit_id", "credit_id", False),
             ("gender", "gender", True), ("name", "name", False), ("order", "cast_order", True),
             ("profile_path", "profile_path", False)]
CREW_KEYS = [("credit_id", "credit_id", False), ("department", "department", False), ("gender", "gender", True),
             ("job", "job", False), ("name", "name", False), ("profile_path", "profile_path", False)]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def movie_id(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    v = int(text.split(".")[0])
    return v if INT_MIN <= v <= INT_MAX else None


def parse_cell(cell):
    if cell is None:
        return None
    try:
        v = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(v, list) or not all(isinstance(m, dict) for m in v):
        return None
    return v


def _text(v):
    return None if v is None else (v if isinstance(v, str) else str(v))


def _int(v):
    s = _text(v)
    if s is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", s):
        return None
    i = int(s)
    return i if INT_MIN <= i <= INT_MAX else None


def member_row(m, keys):
    """(typed catalogue row, first problem field, its length) of one member."""
    out, problem, length = [], None, None
    for key, column, is_int in keys:
        raw = _text(m.get(key))
        if is_int:
            out.append(_int(raw))
            if problem is None and raw is not None and re.fullmatch(r"-?[0-9]+", raw) and _int(raw) is None:
                problem, length = column, None
        else:
            out.append(raw)
            if problem is None and raw is not None and len(raw) > 255:
                problem, length = column, len(raw)
    return tuple(out), problem, length


def stored_rating(r):
    if r is None:
        return None
    d = Decimal(repr(r)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return None if abs(d) >= 10 else d


class Model:
    def __init__(self, folder: str):
        self.credits = rows(folder, "movie_credits")
        self.raw_ratings = rows(folder, "movie_ratings")
        self.metadata = rows(folder, "movie_metadata")
        self.cast, self.crew, self.member_rejects, self.parse_rejects = [], [], [], []
        self.movies = {}
        for line in self.credits:
            mid = movie_id(line["id"])
            if mid is None:
                self.parse_rejects.append((line["id"], "invalid_id"))
                continue
            self.movies.setdefault(mid, f"Title for movie {mid}")
            for cell, keys, out, label in [(line["cast"], CAST_KEYS, self.cast, "cast"),
                                           (line["crew"], CREW_KEYS, self.crew, "crew")]:
                members = parse_cell(cell)
                if members is None:
                    self.parse_rejects.append((line["id"], f"{label}_unparsable"))
                    continue
                for m in members:
                    row, problem, length = member_row(m, keys)
                    row = (mid,) + row
                    if problem is None:
                        out.append(row)
                    else:
                        self.member_rejects.append((mid, label, _text(m.get("credit_id")), problem, length))
        self.credit_movies = dict(self.movies)
        for r in self.raw_ratings:
            self.movies.setdefault(int(r["movieId"]), f"Title for movie {int(r['movieId'])}")
        self.ratings = [(int(r["userId"]), int(r["movieId"]), stored_rating(r["rating"]), r["timestamp"])
                        for r in self.raw_ratings]
        winners = {}
        for line in sorted(self.metadata, key=lambda x: x["line_no"]):
            mid = movie_id(line["id"])
            if mid is None or line["title"] is None or line["title"] in MISSING:
                continue
            winners.setdefault(mid, line["title"])
        self.refresh_failed = any(len(t) > 255 for t in winners.values())
        if not self.refresh_failed:
            for mid in self.movies:
                if mid in winners:
                    self.movies[mid] = winners[mid]

    def cast_rows(self):
        """(movie_id, cast_id, character_name, credit_id, gender, name, cast_order, profile_path)."""
        return self.cast

    def crew_rows(self):
        return self.crew

    def titled(self, title):
        return {mid for mid, t in self.movies.items() if t is not None and t.lower() == title.lower()}

    def components(self):
        by_movie = defaultdict(set)
        for r in self.cast:
            if r[5] is not None:
                by_movie[r[0]].add(r[5])
        for r in self.crew:
            if r[5] is not None:
                by_movie[r[0]].add(r[5])
        parent = {}

        def find(x):
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for names in by_movie.values():
            names = sorted(names)
            for n in names:
                find(n)
            for n in names[1:]:
                a, b = find(names[0]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        groups = defaultdict(list)
        for n in list(parent):
            groups[find(n)].append(n)
        out = {}
        for members in groups.values():
            smallest = min(members)
            for n in members:
                out[n] = (smallest, len(members))
        return out

    def separation(self, actor):
        by_movie, by_name = defaultdict(set), defaultdict(set)
        for r in self.cast:
            if r[5] is not None:
                by_movie[r[0]].add(r[5])
                by_name[r[5]].add(r[0])
        if actor not in by_name:
            return {}
        dist, frontier = {actor: 0}, [actor]
        while frontier:
            nxt = []
            for n in frontier:
                for mv in by_name[n]:
                    for other in by_movie[mv]:
                        if other not in dist:
                            dist[other] = dist[n] + 1
                            nxt.append(other)
            frontier = nxt
        return dist
