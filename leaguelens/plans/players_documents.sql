SELECT player_id,
       [struct_pack(player_id := player_id, team := team, full_name := full_name, position := position, number := number,
                    fantasy_positions := fantasy_positions, news_updated := news_updated, sport := sport,
                    active := active)] AS player_data
FROM {{player_data}}
