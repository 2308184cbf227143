-- The label of each rule in force for each pair of source and medium that it matches.
SELECT source, medium, channel_group AS label FROM rule_matches WHERE in_force
