SELECT row_number() OVER (ORDER BY reviews_count DESC, id)::INTEGER AS rank_no,
       id, title, developer, rating, reviews_count
FROM apps
QUALIFY rank_no <= 10
