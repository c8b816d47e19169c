SELECT event, itemid, total_count::INT AS total_count, rank::INT AS rank FROM {{ranked_items}} WHERE rank <= 10
