SELECT * EXCLUDE (state) FROM promotions_in WHERE state = 'snapshot'
