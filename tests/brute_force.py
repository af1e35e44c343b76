"""Brute-force reference implementations for results that SQL cannot express. Input rows are dictionaries."""

from collections import Counter, defaultdict

import numpy as np


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def _iter_match_outcomes(matches):
    """Yield (year, home team id, away team id, home points) for each match between two different teams."""
    for m in matches:
        if m["home_team_id"] != m["away_team_id"]:
            points = (
                np.sign(m["home_team_score"] - m["away_team_score"]).item() + 1
            ) / 2
            yield m["match_date"].year, m["home_team_id"], m["away_team_id"], points


def yearly_elo(matches):
    seasons = defaultdict(list)
    ratings = defaultdict(lambda: 1500.0)
    rows = []
    for year, home, away, points in _iter_match_outcomes(matches):
        seasons[year] += [(home, away, points), (away, home, 1 - points)]
    for year in sorted(seasons):
        residuals_by_team = defaultdict(list)
        for team, opponent, points in seasons[year]:
            residuals_by_team[team].append(
                points - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 400 * sum(residuals) / max(len(residuals), 20)
            rows.append((team, year, len(residuals), ratings[team]))
    return rows


def bradley_terry(matches):
    outcomes = [
        outcome
        for outcome in _iter_match_outcomes(matches)
        if 2000 <= outcome[0] <= 2025
    ]
    teams = sorted({team for _, home, away, _ in outcomes for team in (home, away)})
    wins = np.zeros((len(teams), len(teams)))
    for _, home, away, points in outcomes:
        wins[teams.index(home), teams.index(away)] += points
        wins[teams.index(away), teams.index(home)] += 1 - points
    match_counts = wins + wins.T
    log_strengths = np.zeros(len(teams))
    for _ in range(100):
        win_prob = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        prior_win_prob = 1 / (1 + np.exp(-log_strengths))
        gradient = (
            wins.sum(1) + 5 - 10 * prior_win_prob - (match_counts * win_prob).sum(1)
        )
        hessian_weights = match_counts * win_prob * (1 - win_prob)
        log_strengths += (
            np.linalg.solve(
                np.diag(
                    hessian_weights.sum(1) + 10 * prior_win_prob * (1 - prior_win_prob)
                )
                - hessian_weights,
                gradient,
            )
            / 2
        )
    ratings = 1500 + 400 * log_strengths / np.log(10)
    return [
        (team, int(match_counts[i].sum()), wins[i].sum(), ratings[i])
        for i, team in enumerate(teams)
    ]


def page_rank(matches):
    win_counts = Counter(
        (home, away) if points else (away, home)
        for _, home, away, points in _iter_match_outcomes(matches)
        if points != 0.5
    )
    teams = sorted({team for pair in win_counts for team in pair})
    adjacency = np.array(
        [[win_counts[winner, loser] for loser in teams] for winner in teams]
    )
    transitions = np.where(
        adjacency.sum(0) > 0,
        adjacency / np.maximum(adjacency.sum(0), 1),
        1 / len(teams),
    )
    scores = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * transitions, np.full(len(teams), 0.15 / len(teams))
    )
    return list(
        zip(
            teams, adjacency.sum(1).tolist(), adjacency.sum(0).tolist(), scores.tolist()
        )
    )
