-- Users, stages and revenue per day, market, traffic source and channel, over all hosts.
SELECT * EXCLUDE (in_force) FROM channel_totals_by_rules WHERE in_force
