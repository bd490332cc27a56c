SELECT row_number() OVER (ORDER BY listing_count DESC, neighborhood_id)::INTEGER AS rank_no, *
FROM ${neighborhoods}
QUALIFY rank_no <= 5
