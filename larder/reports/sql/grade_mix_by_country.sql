-- uses: product_members
SELECT member_name AS country_code, count(*) FILTER (nutriscore_grade = 'A') AS grade_a,
       count(*) FILTER (nutriscore_grade = 'B') AS grade_b, count(*) FILTER (nutriscore_grade = 'C') AS grade_c,
       count(*) FILTER (nutriscore_grade = 'D') AS grade_d, count(*) FILTER (nutriscore_grade = 'E') AS grade_e,
       count(*) - count(nutriscore_grade) AS ungraded,
       (grade_a + grade_b) / nullif(count(nutriscore_grade), 0) AS good_grade_share,
       if(good_grade_share IS NULL, NULL, rank() OVER (ORDER BY good_grade_share DESC NULLS LAST))::INTEGER AS share_rank
FROM product_members
WHERE kind = 'country'
GROUP BY member_name
