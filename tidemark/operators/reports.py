"""Printable text leaderboards, one per window.

Each window's ranking holds at most N rows, so gathering it into one array
per window is bounded by N, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import render_bound

# Default labels of the leaderboard layout: window end time, item ID,
# page URL, popularity; the closing rule is 34 '=' signs.
WINDOW_END_LABEL = "窗口结束时间: "
ITEM_LABEL = "商品ID="
PAGE_LABEL = "页面URL="
SCORE_LABEL = " 热门度="
RULE = "=" * 34


def leaderboard(
    ranked: DataFrame,
    key_col: str,
    key_label: str,
    window_col: str = "window_end",
    score_col: str = "cnt",
    rank_col: str = "row_num",
    header_label: str = WINDOW_END_LABEL,
    score_label: str = SCORE_LABEL,
    rule: str = RULE,
) -> DataFrame:
    """One ``report`` string per window from ranked rows.

    Layout: the header label and the window end as ``yyyy-MM-dd HH:mm:ss.S``,
    then ``NO<rank>:  <key label><key><score label><score>`` per rank in rank
    order, then the rule; every line ends in a newline.
    """
    line = F.concat(
        F.lit("NO"), F.col(rank_col).cast("string"), F.lit(":  "), F.lit(key_label),
        F.col(key_col).cast("string"), F.lit(score_label), F.col(score_col).cast("string"), F.lit("\n"),
    )
    grouped = ranked.groupBy(window_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines")
    )
    return grouped.select(
        F.col(window_col),
        F.concat(
            F.lit(header_label), render_bound(F.col(window_col)), F.lit("\n"),
            F.array_join(F.transform("_lines", lambda x: x["l"]), ""),
            F.lit(rule + "\n"),
        ).alias("report"),
    )
