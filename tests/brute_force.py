"""Brute-force reference implementations of jobs SQL cannot express. Tables are lists of dicts."""

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

COLUMN_BY_OP = {"reserve": "reserved_by", "issue": "received_by"}


def deduplicate(rows: list[dict], *key: str) -> list[dict]:
    by_key = {tuple(row[column] for column in key): row for row in rows}
    return [by_key[values] for values in sorted(by_key)]


class Ledger:
    """An in-memory ledger with row-level writes and statement-level rollback."""

    def __init__(self, copies: list[dict]):
        self.copies = {}
        self.balance = Counter()
        self.reserved = Counter()
        self._undo = []
        for copy in copies:
            self._put(copy["id"], copy)

    def write(self, copy: dict) -> None:
        self._undo.append((copy["id"], self.copies.get(copy["id"])))
        self._put(copy["id"], copy)

    def end_statement(self, keep: bool) -> None:
        while self._undo:
            undo_entry = self._undo.pop()
            if not keep:
                self._put(*undo_entry)

    def failure(self, new: dict) -> tuple[str, int] | None:
        reserver = new["reserved_by"]
        recipient = new["received_by"]
        is_new = (
            reserver is not None and reserver != self.copies[new["id"]]["reserved_by"]
        )
        if is_new and self.points(reserver) <= self.reserved[reserver]:
            return "reserve", reserver
        if recipient is not None and self.points(recipient) == 0:
            return "receive", recipient
        return None

    def points(self, member: int) -> int:
        return max(self.balance[member], 0)

    def _put(self, copy_id: int, new: dict | None) -> None:
        for copy, sign in ((self.copies.pop(copy_id, None), -1), (new, 1)):
            if copy:
                self.balance[copy["received_from"]] += sign
                self.balance[copy["received_by"]] -= sign
                if copy["reserved_by"] != copy["received_by"]:
                    self.reserved[copy["reserved_by"]] += sign
        if new:
            self.copies[copy_id] = new


def totals(copies) -> dict[tuple[str, int], int]:
    """Return the total of each account, omitting zero totals."""
    sums = Counter()
    for copy in copies:
        sums["points", copy["received_from"]] += 1
        sums["points", copy["received_by"]] -= 1
        sums["reserved", copy["reserved_by"]] += (
            copy["reserved_by"] != copy["received_by"]
        )
        sums["on_hand", copy["id_books"]] += copy["received_by"] is None
    return {
        account: total
        for account, total in sums.items()
        if total and account[1] is not None
    }


def postings(export: dict) -> list[tuple]:
    copies = {copy["id"]: copy for copy in export["books_on_stock"]}
    running_totals = Counter(totals(copies.values()))
    rows = []
    for request in deduplicate(export["stock_requests"], "seq"):
        old = copies.get(request["id_copy"])
        member = request["id_users"]
        if request["op"] == "donate":
            new = {"id_books": request["id_books"], "received_from": member}
            before = {}
            after = totals([new | dict.fromkeys(COLUMN_BY_OP.values())])
        elif request["op"] in COLUMN_BY_OP and old:
            copies[old["id"]] = new = old | {COLUMN_BY_OP[request["op"]]: member}
            before, after = totals([old]), totals([new])
        else:
            continue
        for account in before | after:
            if delta := after.get(account, 0) - before.get(account, 0):
                running_totals[account] = total = running_totals[account] + delta
                rows.append((request["seq"], *account, delta, total, max(total, 0)))
    return rows


def group_by_statement(export: dict) -> dict[int, list[dict]]:
    grouped = defaultdict(list)
    for row in deduplicate(export["stock_requests"], "seq"):
        grouped[row["statement_id"]].append(row)
    for rows in grouped.values():
        rows.sort(
            key=lambda row: (row["id_copy"] is not None, row["id_copy"], row["seq"])
        )
    return grouped


def guard_statements(export: dict) -> list[tuple]:
    ledger = Ledger(export["books_on_stock"])
    results = []
    for statement_id, rows in group_by_statement(export).items():
        rows = [
            row
            for row in rows
            if row["op"] in COLUMN_BY_OP and row["id_copy"] in ledger.copies
        ]
        outcome = ("ok", None, None)
        for row in rows:
            new = {
                **ledger.copies[row["id_copy"]],
                COLUMN_BY_OP[row["op"]]: row["id_users"],
            }
            if failure := ledger.failure(new):
                outcome = (failure[0], row["seq"], failure[1])
                break
            ledger.write(new)
        ledger.end_statement(keep=False)
        if rows:
            results.append((statement_id, *outcome))
    return results


def replay(export: dict, clock: datetime) -> tuple[list[tuple], Ledger]:
    ledger = Ledger(export["books_on_stock"])
    results = []
    existing_ids = set(ledger.copies)
    max_id = max(ledger.copies, default=0)
    members = {None, *(row["id"] for row in export["users"])}
    titles = {None, *(row["id"] for row in export["books"])}
    for statement_id, rows in group_by_statement(export).items():
        outcome = ("ok", None)
        for row in rows:
            foreign_keys_valid = row["id_users"] in members
            failure = None
            if row["op"] == "donate":
                foreign_keys_valid &= row["id_books"] in titles
                new = {
                    "id": max_id + len(ledger.copies) - len(existing_ids) + 1,
                    "id_books": row["id_books"],
                    "received_from": row["id_users"],
                    "registred_at": clock,
                    "updated_at": clock,
                    "reserved_by": None,
                    "received_by": None,
                }
            elif row["op"] in COLUMN_BY_OP and row["id_copy"] in existing_ids:
                old = ledger.copies[row["id_copy"]]
                new = {**old, COLUMN_BY_OP[row["op"]]: row["id_users"]}
                new["updated_at"] = old["updated_at"] if new == old else clock
                failure = ledger.failure(new)
            else:
                continue
            if failure or not foreign_keys_valid:
                outcome = (failure[0] if failure else "reference", row["seq"])
                break
            ledger.write(new)
        ledger.end_statement(keep=outcome[0] == "ok")
        results.append((statement_id, *outcome))
    return results, ledger


def admission(export: dict) -> list[tuple]:
    ledger = Ledger(export["books_on_stock"])
    results = []
    issued = set()
    balance = ledger.balance
    reservations = defaultdict(set)
    for copy in ledger.copies.values():
        if copy["reserved_by"] != copy["received_by"]:
            reservations[copy["reserved_by"]].add(copy["id"])
    for row in deduplicate(export["stock_requests"], "seq"):
        member = row["id_users"]
        op = row["op"]
        copy = ledger.copies.get(row["id_copy"])
        if member is None or op not in ("donate", *COLUMN_BY_OP):
            continue
        decision = "accepted"
        if op == "donate":
            balance[member] += 1
        elif (
            copy is None
            or copy["received_by"] is not None
            or copy["reserved_by"] not in (None, member)
            or (member, copy["id"]) in issued
        ):
            decision = "deferred"
        elif op == "reserve" and (
            copy["id"] in reservations[member]
            or balance[member] > len(reservations[member])
        ):
            reservations[member].add(copy["id"])
        elif op == "issue" and balance[member] > 0:
            balance[member] -= 1
            reservations[member].discard(copy["id"])
            issued.add((member, copy["id"]))
        else:
            decision = "rejected"
        results.append(
            (row["seq"], member, decision, balance[member], len(reservations[member]))
        )
    return results


def allocation(export: dict) -> list[tuple]:
    copies = export["books_on_stock"]
    ledger, results = Ledger(copies), []
    budget = ledger.balance - ledger.reserved
    stock = Counter(
        copy["id_books"]
        for copy in copies
        if copy["reserved_by"] is copy["received_by"] is None
    )
    wishes = deduplicate(export["users_wishlists"], "id_users", "id_books")
    for wish in sorted(wishes, key=lambda wish: wish["created_at"] or datetime.max):
        member, title = wish["id_users"], wish["id_books"]
        if (wish["wish_count"] or 0) > 0:
            budget_outcome = "granted" if budget[member] else "no_points"
            outcome = budget_outcome if stock[title] else "no_copy"
            stock[title] -= outcome == "granted"
            budget[member] -= outcome == "granted"
            results.append((member, title, outcome))
    return results


def components(edges) -> dict[int, tuple[int, int]]:
    """Map each node to its connected component's minimum node and size, ignoring self-loops."""
    neighbors = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    for start in sorted(neighbors):
        if start not in component_by_node:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbors[node] for node in frontier)) - visited
                )
            component_by_node.update(dict.fromkeys(visited, (start, len(visited))))
    return component_by_node


def supply_edges(export: dict) -> list[tuple[int, int]]:
    pairs = [
        (copy["received_by"], copy["received_from"])
        for copy in export["books_on_stock"]
    ]
    return [pair for pair in pairs if None not in pair and pair[0] != pair[1]]


def circles(export: dict) -> list[tuple]:
    edges = set(supply_edges(export))
    mutual_edges = [(a, b) for a, b in edges if (b, a) in edges]
    degree = Counter(a for a, _ in mutual_edges)
    return [
        (node, degree[node], *component)
        for node, component in components(mutual_edges).items()
    ]


def pagerank(edges: list[tuple[int, int]], iterations: int = 20) -> list[tuple]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    rank = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(rank[node] for node in nodes if not out_degree[node])
        next_rank = {node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes}
        for src, dst in edges:
            next_rank[dst] += 0.85 * rank[src] / out_degree[src]
        rank = next_rank
    return [(node, rank[node], in_degree[node]) for node in nodes]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(costs[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return costs[-1]


def same_author_title_pairs(export: dict) -> set[tuple]:
    names = {book["id"]: book["name_book"] for book in export["books"]}
    by_author = defaultdict(set)
    for link in export["books_links"]:
        if link["id_authors"] is not None and names.get(link["id_books"]) is not None:
            by_author[link["id_authors"]].add(
                (link["id_books"], names[link["id_books"]])
            )
    return {
        pair
        for titles in by_author.values()
        for pair in combinations(sorted(titles), 2)
    }


def misspelt_pairs(export: dict) -> list[tuple]:
    return [
        (id_a, id_b, distance)
        for (id_a, name_a), (id_b, name_b) in same_author_title_pairs(export)
        if abs(len(name_a) - len(name_b)) <= 2
        and (distance := edit_distance(name_a.lower(), name_b.lower())) in (1, 2)
    ]


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize(
        "NFD", name.strip(" ").lower().replace("й", "\1")
    )
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def title_clusters(export: dict) -> list[tuple]:
    edges = [
        (id_a, id_b)
        for (id_a, name_a), (id_b, name_b) in same_author_title_pairs(export)
        if normalize_name(name_a)
        == normalize_name(name_b)
        != normalize_name("Без названия")
    ]
    first_id_by_isbn = {}
    for book in export["books"]:
        if isbn := (book["isbn"] or "").replace("-", "").replace(" ", ""):
            edges.append((first_id_by_isbn.setdefault(isbn, book["id"]), book["id"]))
    clusters = components(edges)
    return [
        (book["id"], *clusters.get(book["id"], (book["id"], 1)))
        for book in export["books"]
    ]


def merged_titles(export: dict) -> list[tuple]:
    canonical_ids = {title: cluster for title, cluster, _ in title_clusters(export)}

    def group_by_canonical_id(rows: list[dict]) -> dict[int, list[dict]]:
        groups = defaultdict(list)
        for row in rows:
            groups[canonical_ids.get(row["id_books"])].append(row)
        return groups

    def get_latest_per_member(rows: list[dict]) -> list[dict]:
        ranked = sorted(
            rows, key=lambda row: (row["updated_at"] or datetime.min, -row["id_books"])
        )
        return list({row["id_users"]: row for row in ranked}.values())

    table_names = (
        "books_on_stock users_comments users_wishlists books_rating books_links".split()
    )
    tables = [group_by_canonical_id(export[name]) for name in table_names]
    results = []
    for title, cluster_size in Counter(canonical_ids.values()).items():
        copies, comments, wishes, votes, links = (table[title] for table in tables)
        wishes, votes = get_latest_per_member(wishes), get_latest_per_member(votes)
        scores = [
            {"Awful": 0, "Bad": 1, "Normal": 2, "Good": 3}.get(v["rating"], 4)
            for v in votes
        ]
        distinct_links = {
            pair for link in links for pair in link.items() if pair[1] is not None
        }
        results.append(
            (
                title,
                cluster_size,
                len(copies),
                sum(copy["received_by"] is None for copy in copies),
                len(comments),
                len(wishes),
                sum(wish["wish_count"] or 0 for wish in wishes),
                len(votes),
                round(100 * sum(scores) / len(scores)) / 100 if scores else None,
                sum(column != "id_books" for column, _ in distinct_links),
            )
        )
    return results
