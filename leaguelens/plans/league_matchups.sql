WITH box AS {{matchup_team_box}}
SELECT league_key, week,
       list(struct_pack(matchup_id := matchup_id, roster_id := roster_id, points := points,
                        custom_points := custom_points, players := players, starters := starters,
                        starter_points := starter_points, player_points := player_points)
            ORDER BY matchup_id, roster_id) AS league_matchup
FROM box
GROUP BY league_key, week
