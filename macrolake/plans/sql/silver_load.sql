WITH winners AS ${winning_versions}
SELECT * FROM ${merged_observations}
