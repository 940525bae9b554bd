"""The snapshot tables that landed league responses feed, and their columns.

The provider sends flat rows whose fields are the columns, so these names are
its own.  Every table has ``inserted_timestamp`` besides.
"""

from __future__ import annotations

_SLOTS = range(1, 11)

# Columns by table, in the provider's spelling.
RESPONSE_TABLES = {
    table: columns.split()
    for table, columns in {
        "allgames": "code game_id game_key is_game_over is_live_draft_lobby_active is_offseason is_registration_over name season type url",
        "games": "code game_id game_key name type url is_game_over is_offseason is_registration_over season",
        "game_weeks": "display_name game_key game_week game_week_end game_week_start",
        "leagues": "allow_add_to_dl_extra_pos current_week draft_status edit_key felo_tier game_code iris_group_chat_id is_cash_league "
        "is_finished is_plus_league is_pro_league end_date end_week league_id league_key name password start_date start_week "
        "league_type league_update_timestamp url logo_url num_teams renew renewed scoring_type season short_invitation_url weekly_deadline",
        "settings": "cant_cut_list draft_pick_time draft_time draft_together draft_type has_multiweek_championship "
        "has_playoff_consolation_games is_auction_draft is_publicly_viewable league_key max_teams max_weekly_adds "
        "num_playoff_consolation_teams num_playoff_teams persistent_url pickem_enabled player_pool playoff_start_week post_draft_players "
        "scoring_type sendbird_channel_url trade_end_date trade_ratify_type trade_reject_time uses_faab uses_fractional_points "
        "uses_lock_eliminated_teams uses_median_score uses_negative_points uses_playoff uses_playoff_reseeding waiver_rule waiver_time "
        "waiver_type league_premium_features",
        "stat_modifiers": "league_key stat_id value",
        "stat_groups": "group_abbr group_display_name group_name league_key",
        "stat_categories": "abbr display_name game_key is_enabled enabled is_excluded_from_display is_only_display_stat league_key "
        "position_type sort_order name stat_group stat_id",
        "position_types": "display_name game_key type",
        "roster_positions": "abbreviation display_name game_key is_bench is_disabled_list is_starting_position league_key position position_type",
        "teams": "clinched_playoffs draft_grade draft_position draft_recap_url faab_balance has_draft_grade is_owned_by_current_login "
        "league_key league_scoring_type number_of_moves number_of_trades roster_adds team_id team_key team_logo_url name url week waiver_priority "
        + " ".join(f"manager_{i}_{x}" for i in (1, 2) for x in ("felo_score", "felo_tier", "guid", "id", "name")),
        "players": "editorial_player_key first_ascii_name first_name full_name headshot_url is_keeper_cost is_keeper_kept is_keeper_status "
        "last_ascii_name last_name league_key player_id player_key player_url",
        "matchups": "is_consolation is_matchup_recap_available is_playoffs is_tied league_key matchup_recap_title matchup_recap_url status week "
        "week_end week_start winner_team_key "
        + " ".join(
            f"matchup_grade_{i}_grade matchup_grade_{i}_team_key team_{i}_key team_{i}_points team_{i}_projected_points team_{i}_win_probability"
            for i in (1, 2)
        ),
        "rosters": "bye_weeks editorial_team_abr editorial_team_full_name editorial_team_key editorial_team_url eligible_positions "
        "has_player_notes has_recent_player_notes injury_note is_undroppable player_key player_notes_last_timestamp position_type "
        "primary_position week selected_position selected_position_is_flex team_key uniform_number",
        "draft_results": "pick round league_key player_key team_key",
        "player_draft_analysis": "average_cost average_pick average_round league_key percent_drafted player_key preseason_average_cost "
        "preseason_average_pick preseason_average_round preseason_percent_drafted",
        "player_pct_owned": "bye_weeks editorial_player_key editorial_team_abr editorial_team_full_name editorial_team_key editorial_team_url "
        "eligible_positions first_ascii_name first_name full_name has_player_notes has_recent_player_notes headshot_url injury_note "
        "is_keeper_cost is_keeper_kept is_keeper_status is_undroppable last_ascii_name last_name league_key week percent_owned_delta "
        "percent_owned_value player_id player_key player_notes_last_timestamp player_url position_type primary_position uniform_number",
        "player_stats": "league_key player_key week stat_id stat_value total_points",
        "transactions": "faab_bid league_key tradee_team_key tradee_team_name trader_team_key trader_team_name transaction_id transaction_key "
        "status timestamp type "
        + " ".join(
            f"player_{x}_{i}" for x in ("destination_team_key", "destination_type", "key", "source_type", "type") for i in _SLOTS
        ),
    }.items()
}

_SCORING = "leagues teams settings roster_positions stat_categories stat_groups stat_modifiers"

# The tables that responses of each endpoint may hold.
RESPONSE_ENDPOINTS = {
    endpoint: tables.split()
    for endpoint, tables in {
        "all_game_keys": "allgames",
        "game": "games game_weeks stat_categories position_types roster_positions",
        "league_preseason": _SCORING,
        "league_draft_result": "leagues draft_results teams",
        "league_matchup": "leagues matchups",
        "league_transaction": "leagues transactions",
        "league_offseason": f"{_SCORING} draft_results transactions",
        "roster": "teams rosters",
        "player": "players",
        "player_draft_analysis": "players player_draft_analysis",
        "player_stat": "players player_stats",
        "player_pct_owned": "players player_pct_owned",
    }.items()
}
