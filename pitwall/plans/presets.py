"""Model presets: which features, how gaps are filled, how rain adjusts
qualifying, the hold-out share and the tree settings.

Each preset is one configuration of the same race-prediction job; the six
cover the variants the project has used across race weekends.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Preset:
    name: str
    features: tuple[str, ...]          # model features, in order
    label: str                         # race_inputs column used as the label
    test_pct: int                      # hold-out share in percent
    seed: int
    trees: int
    learning_rate: float
    depth: int
    subsample: float = 1.0             # share of training rows per tree
    colsample: float = 1.0             # share of features per tree
    seconds_features: tuple[str, ...] = ()  # features measured in seconds (centred in pooled models)
    quali_feature: str = "quali_s"     # the preset's qualifying-time feature


PRESETS: dict[str, Preset] = {
    "sectors": Preset(
        "sectors", ("quali_s", "rain_prob", "temp_c", "s1_s", "s2_s", "s3_s"),
        "label_complete_s", 20, 38, 200, 0.1, 3,
        seconds_features=("quali_s", "s1_s", "s2_s", "s3_s")),
    "sectors_wet": Preset(
        "sectors_wet", ("quali_s", "rain_pct", "temp_c", "s1_s", "s2_s", "s3_s", "wet_change_pct"),
        "label_complete_s", 20, 38, 200, 0.1, 3,
        seconds_features=("quali_s", "s1_s", "s2_s", "s3_s")),
    "team_form": Preset(
        "team_form", ("quali_adj_s", "rain_prob", "temp_c", "team_score"),
        "label_complete_s", 20, 38, 200, 0.1, 3,
        seconds_features=("quali_adj_s",), quali_feature="quali_adj_s"),
    "team_pace": Preset(
        "team_pace", ("quali_adj_s", "rain_prob", "temp_c", "team_score", "pace_s_per_km"),
        "label_lap_s", 20, 38, 200, 0.1, 3,
        seconds_features=("quali_adj_s",), quali_feature="quali_adj_s"),
    "clean_air": Preset(
        "clean_air", ("quali_adj_s", "rain_prob", "temp_c", "team_score", "pace_s", "position_change"),
        "label_complete_s", 30, 37, 100, 0.7, 3,
        seconds_features=("quali_adj_s", "pace_s"), quali_feature="quali_adj_s"),
    "clean_air_sampled": Preset(
        "clean_air_sampled", ("quali_adj_s", "rain_prob", "temp_c", "team_score", "pace_s", "position_change"),
        "label_complete_s", 30, 37, 100, 0.1, 6, subsample=0.8, colsample=0.8,
        seconds_features=("quali_adj_s", "pace_s"), quali_feature="quali_adj_s"),
}


def get_preset(name: str) -> Preset:
    """The preset called ``name``; an unknown name fails before any work."""
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown preset {name!r}; choose one of {sorted(PRESETS)}") from None
