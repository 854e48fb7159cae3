-- uses: policy_winners
SELECT * FROM current_rows
