SELECT id, name, age, friends FROM people WHERE age < 21
