SELECT player, count(*) AS events FROM match_events WHERE contains(player, 'Álvarez') GROUP BY player
