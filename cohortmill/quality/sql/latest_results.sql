SELECT *, count(*) OVER (PARTITION BY result_id) AS n_copies
FROM battery
WHERE result_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY result_id
    ORDER BY received_at DESC NULLS LAST, raw_score DESC NULLS LAST, user_id DESC NULLS LAST,
             age DESC NULLS LAST, gender DESC NULLS LAST, education_level DESC NULLS LAST,
             country DESC NULLS LAST, grand_index DESC NULLS LAST, sitting_id DESC NULLS LAST,
             subtest_id DESC NULLS LAST, taken_at DESC NULLS LAST, remark DESC NULLS LAST
) = 1
