"""Position labels and the four peer groups used for ranking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.sqltext import sql_string

# Provider position label -> peer group. Wingers rank with forwards. Labels not
# listed here (for example "Center Back" or any wing back) join no group.
POSITION_GROUPS: dict[str, str] = {
    "Center Forward": "Forward",
    "Left Center Forward": "Forward",
    "Right Center Forward": "Forward",
    "Left Wing": "Forward",
    "Right Wing": "Forward",
    "Center Attacking Midfield": "Midfielder",
    "Left Midfield": "Midfielder",
    "Right Midfield": "Midfielder",
    "Left Center Midfield": "Midfielder",
    "Right Center Midfield": "Midfielder",
    "Center Defensive Midfield": "Midfielder",
    "Left Defensive Midfield": "Midfielder",
    "Right Defensive Midfield": "Midfielder",
    "Left Back": "Defender",
    "Right Back": "Defender",
    "Left Center Back": "Defender",
    "Right Center Back": "Defender",
    "Goalkeeper": "Goalkeeper",
}

PEER_GROUPS = ("Forward", "Midfielder", "Defender", "Goalkeeper")

# Label that marks a bench appearance; it never decides a player's position.
SUBSTITUTE = "Substitute"


def position_group(position: Column, mapping: Mapping[str, str] = POSITION_GROUPS) -> Column:
    """Peer group of a position label, null when the label is unmapped."""
    pairs = ", ".join(f"{sql_string(label)}, {sql_string(group)}" for label, group in mapping.items())
    return F.try_element_at(F.expr(f"map({pairs})"), position)
