"""Formulas for match metrics, contribution, performance and rating.

All are native column expressions, evaluated inside whole-stage codegen. A
ratio whose denominator is zero is 0.0, the value a player starts from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types the rating reads.
PASS = 8
DUEL = 1
FREE_KICK = 3
SHOT = 10
FOUL = 2
OWN_GOAL_EVENT = 102
PENALTY_SUB_EVENT = 35

# Playing-time weight of a player no substitution names.
FULL_TIME_WEIGHT = 1.05
# Minutes in a match, the denominator of the substitution weight.
MATCH_MINUTES = 90.0
# Absolute performance deductions per foul and per own goal.
FOUL_DEDUCTION = 0.005
OWN_GOAL_DEDUCTION = 0.05
# Rating and chemistry of a player or pair with no history.
NEUTRAL = 0.5

PENALTY_CREDITS = ("taken", "scored")
SHOT_TERMS = ("shots_on_target", "shots_eff")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, or 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def pass_accuracy(acc_normal: Column, acc_key: Column, normal: Column, key: Column) -> Column:
    """Accurate share of passes, key passes weighted double."""
    return ratio(acc_normal + F.lit(2) * acc_key, normal + F.lit(2) * key)


def duel_effectiveness(won: Column, neutral: Column, total: Column) -> Column:
    """Share of duels won, neutral duels counting half."""
    return ratio(won + F.lit(0.5) * neutral, total)


def free_kick_effectiveness(
    effective: Column, penalties: Column, penalty_goals: Column, total: Column, penalty_credit: str = "taken"
) -> Column:
    """Effective kicks plus penalty credit, per kick.

    With `penalty_credit="taken"` every penalty earns credit on top of being
    effective, so the value can reach 2; with `"scored"` only scored ones do.
    """
    if penalty_credit not in PENALTY_CREDITS:
        raise ValueError(f"penalty_credit must be one of {PENALTY_CREDITS}")
    credit = penalties if penalty_credit == "taken" else penalty_goals
    return ratio(effective + credit, total)


def shot_effectiveness(goals: Column, on_target: Column, total: Column) -> Column:
    """Goals per shot, other shots on target counting half."""
    return ratio(goals + F.lit(0.5) * on_target, total)


def contribution(
    pass_acc: Column,
    duel_eff: Column,
    fkick_eff: Column,
    shots_on_target: Column,
    shots_eff: Column,
    weight: Column,
    shot_term: str = "shots_on_target",
) -> Column:
    """Mean of four metrics scaled by playing time.

    The default fourth term is the raw count of on-target shots that were not
    goals; `shot_term="shots_eff"` uses shot effectiveness instead.
    """
    if shot_term not in SHOT_TERMS:
        raise ValueError(f"shot_term must be one of {SHOT_TERMS}")
    fourth = shots_on_target.cast("double") if shot_term == "shots_on_target" else shots_eff
    return (pass_acc + duel_eff + fkick_eff + fourth) / F.lit(4.0) * weight


def performance(contrib: Column, fouls: Column, own_goals: Column) -> Column:
    """Contribution minus absolute deductions for fouls and own goals."""
    return contrib - (F.lit(FOUL_DEDUCTION) * fouls + F.lit(OWN_GOAL_DEDUCTION) * own_goals)


def rating_step(previous: Column, perf: Column) -> Column:
    """Next rating: the mean of the previous rating and the match performance."""
    return (previous + perf) / F.lit(2.0)


def chemistry_step(d1: Column, d2: Column, teammates: Column) -> Column:
    """Signed chemistry change of a pair from both rating changes of a match.

    Teammates gain when both ratings moved the same way and lose when they moved
    in opposite directions; opponents the reverse. A zero change on either side
    gives no step. Signs are taken on the exact doubles.
    """
    magnitude = F.abs((d1 + d2) / F.lit(2.0))
    direction = F.signum(d1) * F.signum(d2)
    return F.when(teammates, direction * magnitude).otherwise(-direction * magnitude)
