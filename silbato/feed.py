"""Codes and conventions of the match feed.

The feed's pages carry numeric kind codes for typed events, commentary lines
and official roles. These are the codes the pipeline relies on, with the
labels it records for them.
"""

# Script element that holds the page's main JSON, and the script type of other JSON blobs.
NEXT_DATA_ID = "__NEXT_DATA__"
JSON_SCRIPT_TYPE = "application/json"

# Official roles in match.persons_role: main referee and video referee.
MAIN_REFEREE_ROLE = 5
VIDEO_REFEREE_ROLE = 9

# Typed event kinds that are cards, and the card type recorded for each.
CARD_TYPES = {10: "amarilla", 11: "segunda_amarilla", 12: "roja_directa"}
YELLOW, SECOND_YELLOW, STRAIGHT_RED = "amarilla", "segunda_amarilla", "roja_directa"

# Awarded penalties: kind 2 in the goal collection (scored), kinds 4-6 in missedPenalty.
PENALTY_KINDS = {"goal": (2,), "missedPenalty": (4, 5, 6)}
PENALTY_EVENT_TYPE = "penalti"

# Video reviews: events of the var collection; kind gives what was reviewed.
REVIEW_COLLECTION = "var"
REVIEW_SUBJECTS = {15: "gol", 16: "gol", 17: "penalti", 18: "penalti",
                   19: "tarjeta", 20: "tarjeta", 21: "tarjeta"}
# Review decision -> outcome for the on-field call (upheld / overturned).
REVIEW_OUTCOMES = {"confirmed": "confirma", "cancelled": "modifica"}
UPHELD, OVERTURNED = "confirma", "modifica"
CARD_SUBJECT = "tarjeta"
# The review kind that can take back a card already shown.
CARD_REVOCATION_KIND = 20

# Goals: kinds that count for the event's own team, and the own goal, which counts for the other.
GOAL_COLLECTION, GOAL_KINDS, OWN_GOAL_KIND = "goal", (1, 2), 3

# Happenings that both feeds tell of: their kinds of typed events and of commentary lines.
TOLD_TWICE = {
    "substitution": ((13, 14), (26,)),
    "yellow": ((10,), (20,)),
    "second_yellow": ((11,), (22,)),
    "straight_red": ((12,), (21,)),
    "goal_disallowed": ((16,), (28,)),
}

# Commentary kinds: a foul line ("Falta de X (Equipo).") and an added-time announcement.
FOUL_COMMENT_KIND = 6
ADDED_TIME_COMMENT_KIND = 31
FIRST_HALF, SECOND_HALF = "FirstHalf", "SecondHalf"

# Match status of a played match.
PLAYED_STATUS = "FullTime"
