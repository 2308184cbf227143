-- Each fact row under the label of every segment that it holds.
SELECT * FROM (
    SELECT *, unnest(['1. Overall', if(is_search, '2. Search', NULL), if(is_pcp, '3. PCP', NULL),
                      if(is_pdp, '4. Product', NULL), if(is_my_account, '5. My Account', NULL),
                      if(is_solutions, '6. Solutions', NULL)]) AS segment
    FROM session_days
) WHERE segment IS NOT NULL
