SELECT name, (age + 10)::INTEGER AS age_plus_ten FROM people
