-- uses: answer_lists
SELECT consultation_id AS id, asked, confirmed FROM answer_lists
