-- uses: progress.single_codes, next_choices
SELECT id AS evidence, evidence AS neighbour, place, distance FROM next_choices
