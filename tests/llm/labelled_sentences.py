"""Individually written sentences with PII spans labelled as [kind:value]. All people and numbers are fictional."""

import re

LABELLED_SENTENCES = """
From: [name:John Smith]
I spoke with [name:Emma Wilson] yesterday.
The invoice was approved by [name:Priya Raman] on Tuesday.
Please forward the minutes to [name:Daniel Okonkwo] before noon.
[name:Laura Bianchi] has joined our accounts team.
Our neighbour [name:Peter Lindqvist] lent us a ladder.
According to [name:Maria Gonzalez], the roof leaks every spring.
The prize went to [name:Ahmed Farouk] for a study of bees.
Thanks to [name:Hannah Brooks] and [name:Tom Whitfield] for the photos.
Dr. [name:Osei] will see you at ten. Bring the scans that [name:Osei] asked for.
Mrs. [name:Pemberton] called twice. I told [name:Pemberton] to try again later.
The lease was signed by [name:Torvald Ekre]. A copy went to [name:Ekre] by post.
Hello, my name is [name:Ngozi Adeyemi] and I teach chemistry.
Dear [name:Susan], the parcel arrived safely.
Hi [name:Marcus], could you check the figures again?
Best regards, [name:Olivia Chen]
To: [name:Robert Kowalski]
Cc: [name:Fatima Zahra]
Author: [name:Kenji Watanabe]
Patient: [name:Helen Marsh]
The witness, [name:George Papadakis], saw nothing. Later [name:Papadakis] changed the story.
We hired [name:Sofia Petrova] in May. Since then [name:Petrova] has closed nine deals.
A letter from [name:Thaddeus Crane] lay on the table.
Ask [name:Yevgenia] whether the room is free.
[name:Wojciech Nowicki] repaired the organ last winter.
The goal was scored by [name:Luis Herrera] in the last minute.
My sister [name:Rachel] moves house next week.
Yesterday [name:David Kim] resigned from the board.
Prof. [name:Anneke Visser] gave the opening lecture.
It was written by [name:Ines Carvalho] during a long voyage.
Herr [name:Baumgartner] kommt am Montag.
Gestern hat [name:Stefan Hoffmann] den Vertrag unterschrieben.
Madame [name:Lefebvre] est absente cette semaine.
Nous avons rencontré [name:Pierre Garnier] à la gare.
Hola, me llamo [name:Carmen Ortiz] y soy enfermera.
Ayer hablé con [name:Javier Molina] sobre el alquiler.
The tenant lives at [address:48 Linden Road] with two cats.
Send the keys to [address:7 Harbour Street] by Friday.
Address: [address:1200 North Maple Avenue]
They moved to [address:15 Orchard Lane] last year.
Adresse: [address:Berliner Straße 12]
Elle habite au [address:22 rue Mercier] depuis un an.
You can call [telephone:555-014-2290] after six.
Phone: [telephone:(555) 013-8842]
My mobile is [telephone:0770 090012] if the train is late.
Ring me on [telephone:555-0199] tonight.
The form lists SSN: [identifier:000-12-3456] in the first box.
A guest left passport number [identifier:X00412233] at the desk.
Pay into IBAN [identifier:XX00 1111 2222 3333 4444 55] within a month.
Mr. [name:Alvarez] lives at [address:9 Quarry Drive]. Nobody has seen [name:Alvarez] since June.
Dear Customer, your order has shipped.
Please contact Customer Support for a refund.
Dear Colleagues, the office closes early today.
Dear Sir or Madam, I am writing about the vacancy.
From: Billing Department
To: All Staff
The treaty was signed by France and Spain.
This guide was written by Technical Services.
For a new badge, contact Human Resources.
Name: Untitled Document
Hello World is the first program that most people write.
Hi Team, the build is green again.
Dear Parents, the trip is postponed.
In an emergency contact Mountain Rescue at once.
The train leaves Victoria Station at nine.
We flew from New York to Buenos Aires.
The Supreme Court will hear the case in October.
Lake Geneva was calm that morning.
The United Nations met on Monday.
Open the Control Panel and choose Display Settings.
Machine Learning is taught in the second year.
The Wilson Foundation funds rural libraries.
Our hotel faces the Pacific Ocean.
Easter falls in April this year.
Read the Privacy Policy before you continue.
The Industrial Revolution changed how cloth was made.
Mount Kenya is visible on clear days.
Acme Corporation reported higher sales. Shares of Acme rose at once.
Paris is crowded in August. Many leave Paris for the coast.
Will you bring the salad?
Mark the box if you agree.
Rose bushes need pruning in March.
Order 482913 was delivered on 2021-03-14.
The bridge is 1,250 metres long.
Version 10.4 fixes the crash on start.
See page 212 for the full table.
The population grew to 845,000 by 1990.
Flight 447 boards at gate 12.
Call the function twice to warm the cache.
The doctor asked for my name and date of birth.
Chapter 7 covers Linear Algebra.
The Red Cross opened a shelter near Dover.
Christmas Eve is a half day.
Python and Java are both supported.
Die Deutsche Bahn meldet Verspätungen.
Der Zug nach Hamburg fährt um acht Uhr ab.
La Tour Eiffel ferme à minuit.
El Museo Nacional abre los domingos.
Terms and Conditions apply to all offers.
The National Gallery bought two paintings.
""".strip().splitlines()


def unmarked(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Parse a labelled line into its plain text and (kind, start, end) spans."""
    text, spans = "", []
    for plain_text, kind, value in re.findall(r"([^\[]+)|\[(\w+):([^\]]+)\]", line):
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        text += plain_text + value
    return text, spans
