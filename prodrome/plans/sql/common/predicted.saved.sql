-- uses: saved_shares
SELECT * FROM saved_shares WHERE predicted_share >= 0.01 OR (predicted_share >= 0.001 AND severity <= 2)
